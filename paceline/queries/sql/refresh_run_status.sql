-- uses: listing_pages=all_pages, verdicts
WITH fetches AS (
    SELECT verdict, n_records, if(fetched_at IS NULL, 'batch', 'landing') AS source,
        date_trunc('hour', coalesce(fetched_at, (SELECT min(fetched_at) FROM page_responses)))
            AS run_hour
    FROM verdicts
    LEFT JOIN (SELECT DISTINCT 'landed ' || fetch_id AS fetch_id, fetched_at FROM landed_fetches)
        USING (fetch_id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source, run_hour, verdict) AS alike FROM fetches
), runs AS (
    SELECT source, run_hour, count(*) AS fetches, count(*) FILTER (verdict = 'ok') AS ok_fetches,
        coalesce(sum(n_records) FILTER (verdict = 'ok'), 0)::BIGINT AS n_records,
        first(verdict ORDER BY alike DESC, verdict) FILTER (verdict <> 'ok') AS main_failure
    FROM counted
    GROUP BY ALL
)
SELECT *, CASE ok_fetches WHEN 0 THEN 'failed' WHEN fetches THEN 'ok' ELSE 'partial' END AS status,
    (ok_fetches = 0)::INT AS exit_code,
    (SELECT count(*) FROM runs failed
        WHERE failed.source = r.source AND failed.run_hour <= r.run_hour
        AND NOT EXISTS (FROM runs good WHERE good.source = r.source AND good.ok_fetches > 0
            AND good.run_hour BETWEEN failed.run_hour AND r.run_hour)) AS failed_in_a_row
FROM runs r
