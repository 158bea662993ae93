-- Every page with its outcome, and whether paging reads it.
-- uses: listing_pages
WITH judged AS (
    SELECT fetch_id, athlete_id, page_no, try_cast(body AS JSON) AS doc,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(doc) = 'OBJECT' AND json_exists(doc, '$.message') THEN 'api_error'
            WHEN json_type(doc) = 'ARRAY' THEN if(json_array_length(doc) > 0, 'rows', 'end')
            ELSE 'bad_body'
        END AS outcome,
        if(outcome IN ('rows', 'end'), json_array_length(doc)::BIGINT, NULL) AS n_records
    FROM listing_pages
)
SELECT *,
    coalesce(sum(n_records) FILTER (page_no >= 1) OVER earlier, 0)::BIGINT AS records_before,
    count(*) FILTER (page_no >= 1 AND outcome = 'rows') OVER earlier = page_no - 1
        AND records_before < 1500 AS is_read
FROM judged
WINDOW earlier AS (
    PARTITION BY fetch_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
