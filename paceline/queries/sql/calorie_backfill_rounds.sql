-- uses: fetched_activities, calorie_cache, detail_calories
WITH RECURSIVE queue AS (
    SELECT athlete_id, src_order, activity_id, calories AS kcal, 1 AS attempt,
        row_number() OVER (PARTITION BY athlete_id ORDER BY src_order) <= 80 AS is_asked
    FROM fetched_activities
    ANTI JOIN calorie_cache USING (athlete_id, started_at)
    JOIN detail_calories USING (athlete_id, activity_id)
    WHERE outcome = 'success'
    UNION ALL
    SELECT athlete_id, src_order, activity_id, kcal, attempt + 1,
        row_number() OVER (PARTITION BY athlete_id ORDER BY src_order) <= 80
    FROM (SELECT * FROM queue QUALIFY bool_or(is_asked AND kcal > 0) OVER (PARTITION BY athlete_id))
    WHERE NOT (is_asked AND kcal > 0)
)
SELECT athlete_id, src_order, activity_id,
    CASE
        WHEN NOT bool_or(is_asked) THEN 'starved'
        WHEN kcal > 0 THEN 'filled'
        ELSE 'no_calories'
    END AS state,
    min(attempt) FILTER (is_asked) AS first_round,
    if(state = 'filled', kcal, 0) AS calories
FROM queue
GROUP BY athlete_id, src_order, activity_id, kcal
