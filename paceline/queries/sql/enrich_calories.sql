-- uses: fetched_activities, calorie_cache, detail_calories
WITH asked AS (
    SELECT athlete_id, src_order, activity_id, outcome, calories,
        count(*) FILTER (outcome = 'success') OVER earlier >= 80
            OR count(*) FILTER (outcome = 'limited') OVER earlier > 0 AS is_too_late
    FROM fetched_activities
    ANTI JOIN calorie_cache USING (athlete_id, started_at)
    LEFT JOIN detail_calories USING (athlete_id, activity_id)
    WINDOW earlier AS (
        PARTITION BY athlete_id ORDER BY src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT athlete_id, src_order, activity_id, calories, 'cache' AS origin
FROM fetched_activities JOIN calorie_cache USING (athlete_id, started_at)
UNION ALL
SELECT athlete_id, src_order, activity_id, if(is_too_late, 0, coalesce(calories, 0)),
    CASE
        WHEN is_too_late THEN 'skipped'
        WHEN outcome = 'success' THEN 'detail'
        WHEN outcome = 'limited' THEN 'limited'
        ELSE 'failed'
    END
FROM asked
