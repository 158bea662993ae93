-- uses: texts=read_csv_logs, typed_texts, fetched_activities, fetch_audit
WITH listed_once AS (
    FROM fetched_activities
    QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY src_order) = 1
), candidates AS (
    SELECT t.athlete_id, t.src_order, count(*) AS n, min(f.activity_id) AS found_id,
        min(f.started_at) AS found_start
    FROM typed_texts t JOIN listed_once f ON f.athlete_id = t.athlete_id
        AND f.started_at::DATE = t.started_at::DATE
        AND f.activity_type = t.activity_type AND f.moving_s = t.moving_s
    GROUP BY ALL
)
SELECT t.* REPLACE (
        if(n = 1, found_id, NULL) AS activity_id,
        if(n = 1, found_start, t.started_at) AS started_at),
    CASE
        WHEN t.started_at IS NULL THEN 'undated'
        WHEN verdict IS DISTINCT FROM 'ok' THEN 'not_fetched'
        WHEN n IS NULL THEN 'unmatched'
        WHEN n > 1 THEN 'ambiguous'
        ELSE 'linked'
    END AS link
FROM typed_texts t
LEFT JOIN candidates USING (athlete_id, src_order)
LEFT JOIN fetch_audit USING (athlete_id)
