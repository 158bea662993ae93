WITH spans AS (
    SELECT athlete_id, src_order, moving_s, started_at, ceil(moving_s)::BIGINT AS length_s,
        started_at + to_seconds(ceil(moving_s)) AS ended_at
    FROM activities
    WHERE started_at IS NOT NULL AND moving_s > 0
), openings AS (
    SELECT DISTINCT athlete_id, started_at AS block_start
    FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans o
        WHERE o.athlete_id = s.athlete_id AND o.started_at < s.started_at
            AND s.started_at < o.ended_at
    )
)
SELECT s.athlete_id, block_start, max(ended_at) AS block_end, count(*) AS sessions,
    first(src_order ORDER BY moving_s DESC, src_order) AS keep_src_order,
    (sum(length_s) - date_diff('second', block_start, block_end))::BIGINT AS double_counted_s
FROM spans s ASOF JOIN openings o ON o.athlete_id = s.athlete_id AND s.started_at >= o.block_start
GROUP BY s.athlete_id, block_start
HAVING count(*) > 1
