-- uses: stream_fetch_audit
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY fetched_at, fetch_id) AS n
    FROM stream_fetch_audit
    JOIN (SELECT DISTINCT fetch_id, landed_at FROM landed_fetches) USING (fetch_id)
)
SELECT athlete_id, count(*) AS fetches,
    count(*) FILTER (verdict = 'ok') AS ok_fetches,
    arg_max(verdict, n) AS last_verdict,
    max(fetched_at) FILTER (verdict = 'ok') AS last_ok_at,
    count(*) - coalesce(max(n) FILTER (verdict = 'ok'), 0) AS failures_since,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM ordered later
        WHERE later.athlete_id = f.athlete_id AND later.n > f.n AND later.landed_at < f.landed_at
    )) AS overtaken
FROM ordered f
GROUP BY athlete_id
