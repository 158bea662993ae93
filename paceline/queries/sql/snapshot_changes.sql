-- uses: fetched_activities
WITH stored AS (
    SELECT * FROM activities
    WHERE activity_id IS NOT NULL AND athlete_id IN (SELECT athlete_id FROM fetched_activities)
    QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY src_order) = 1
), fresh AS (
    SELECT * FROM fetched_activities
    QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY src_order) = 1
)
SELECT athlete_id, activity_id,
    CASE
        WHEN s.src_order IS NULL THEN 'inserted'
        WHEN f.src_order IS NULL THEN 'removed'
        ELSE 'updated'
    END AS change_type,
    if(change_type <> 'updated', NULL, concat_ws(',',
        if(s.started_at IS DISTINCT FROM f.started_at, 'started_at', NULL),
        if(s.activity_name IS DISTINCT FROM f.activity_name, 'activity_name', NULL),
        if(s.activity_type IS DISTINCT FROM f.activity_type, 'activity_type', NULL),
        if(abs(s.distance_km - f.distance_km) <= 1e-6, NULL, 'distance_km'),
        if(abs(s.moving_s - f.moving_s) <= 1e-6, NULL, 'moving_s'))) AS changed_fields
FROM stored s FULL JOIN fresh f USING (athlete_id, activity_id)
WHERE changed_fields IS DISTINCT FROM ''
