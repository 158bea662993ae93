-- The verdict on each fetch, from the last page that paging reads.
-- uses: walked_pages
WITH walks AS (
    SELECT fetch_id, athlete_id,
        count(*) FILTER (is_read) AS pages_read,
        coalesce(sum(n_records) FILTER (is_read), 0)::BIGINT AS n_records,
        arg_max(outcome, page_no) FILTER (is_read) AS last_outcome
    FROM walked_pages
    GROUP BY fetch_id, athlete_id
)
SELECT fetch_id, athlete_id,
    CASE coalesce(last_outcome, 'rows')
        WHEN 'rows' THEN if(n_records >= 1500, 'ok', 'incomplete')
        WHEN 'end' THEN if(n_records > 0, 'ok', 'empty')
        ELSE last_outcome
    END AS verdict,
    pages_read, n_records,
    if(verdict IN ('ok', 'empty'), NULL, pages_read + (verdict = 'incomplete')::INT)::INT
        AS failed_page
FROM walks
