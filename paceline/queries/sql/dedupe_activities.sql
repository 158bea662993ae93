SELECT athlete_id, src_order, activity_id, started_at, calories, count(*) OVER same AS copies
FROM activities
WINDOW same AS (
    PARTITION BY athlete_id,
        CASE
            WHEN activity_id IS NOT NULL THEN json_array('id', activity_id)
            WHEN started_at IS NULL THEN json_array('alone', src_order)
            ELSE json_array(started_at, activity_type, distance_km, moving_s)
        END
)
QUALIFY row_number() OVER (same ORDER BY started_at IS NULL, -coalesce(calories, 0), src_order) = 1
