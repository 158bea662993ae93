-- uses: log
WITH RECURSIVE trimming AS (
    SELECT athlete_id, src_order, activity_type, distance_km * 3600 / moving_s AS implied_kmh,
        0 AS round_no, NULL::VARCHAR AS side
    FROM log
    WHERE activity_type IS NOT NULL AND distance_km > 0 AND moving_s > 0
    UNION ALL
    SELECT athlete_id, src_order, activity_type, implied_kmh, round_no + 1,
        CASE WHEN excess > reach THEN 'fast' WHEN -excess > reach THEN 'slow' END
    FROM (
        SELECT *, ln(implied_kmh) - avg(ln(implied_kmh)) OVER w AS excess,
            3 * stddev_pop(ln(implied_kmh)) OVER w + 1e-9 AS reach
        FROM trimming
        WHERE side IS NULL
        WINDOW w AS (PARTITION BY activity_type)
    )
    QUALIFY bool_or(abs(excess) > reach) OVER (PARTITION BY activity_type)
)
SELECT * FROM trimming WHERE side IS NOT NULL
