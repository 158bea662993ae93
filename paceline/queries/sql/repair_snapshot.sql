-- uses: log=rows_without_repeats, speed_outlier_clipping
WITH survivors AS (
    FROM activities SEMI JOIN dedupe_activities USING (athlete_id, src_order)
), repeats AS (
    SELECT a.athlete_id, a.src_order, s.src_order AS repeat_of
    FROM activities a JOIN survivors s ON a.athlete_id = s.athlete_id AND a.src_order <> s.src_order
        AND a.activity_id IS NOT DISTINCT FROM s.activity_id
    WHERE a.activity_id IS NOT NULL OR a.started_at = s.started_at
        AND (a.activity_type, a.distance_km, a.moving_s)
            IS NOT DISTINCT FROM (s.activity_type, s.distance_km, s.moving_s)
), judged AS (
    SELECT activities.*, repeat_of,
        CASE
            WHEN repeat_of IS NOT NULL THEN 'repeat'
            WHEN started_at IS NULL THEN 'undated'
            WHEN side IS NOT NULL THEN 'outlier'
            ELSE 'kept'
        END AS action
    FROM activities
    LEFT JOIN repeats USING (athlete_id, src_order)
    LEFT JOIN speed_outlier_clipping USING (athlete_id, src_order)
), in_ms AS (
    SELECT athlete_id, action, 3.6 AS factor FROM judged
    WHERE action = 'kept' AND distance_km > 0 AND moving_s > 0 AND speed_kmh > 0
    GROUP BY athlete_id, action
    HAVING median(distance_km * 3600 / moving_s / speed_kmh) BETWEEN 3.24 AND 3.96
)
SELECT athlete_id, src_order, action, repeat_of, factor IS NOT NULL AS converted,
    activity_id, started_at, distance_km, moving_s, speed_kmh * coalesce(factor, 1) AS speed_kmh
FROM judged LEFT JOIN in_ms USING (athlete_id, action)
