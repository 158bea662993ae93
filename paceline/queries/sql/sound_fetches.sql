-- Each athlete's sound landed fetches, numbered in the order in which they were made.
-- uses: stream_fetch_audit
SELECT fetch_id, athlete_id, fetched_at,
    row_number() OVER (PARTITION BY athlete_id ORDER BY fetched_at, fetch_id) AS fetch_no
FROM stream_fetch_audit
WHERE verdict = 'ok'
