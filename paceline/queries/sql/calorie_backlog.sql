-- uses: fetched_activities, calorie_cache
SELECT athlete_id,
    (row_number() OVER (PARTITION BY athlete_id ORDER BY src_order))::INT AS queue_no,
    src_order, activity_id, started_at, count(*) OVER (PARTITION BY athlete_id) AS pending
FROM fetched_activities ANTI JOIN calorie_cache USING (athlete_id, started_at)
QUALIFY queue_no <= 80
