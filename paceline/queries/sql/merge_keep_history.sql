-- uses: refreshed_rows
WITH source AS (
    SELECT * FROM refreshed_rows
    QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY src_order) = 1
)
SELECT *, 'kept' AS action FROM activities ANTI JOIN source USING (athlete_id, activity_id)
UNION ALL
SELECT s.* REPLACE (
        a.src_order AS src_order, if(s.calories = 0, a.calories, s.calories) AS calories),
    'updated'
FROM source s JOIN activities a USING (athlete_id, activity_id)
UNION ALL
SELECT s.* REPLACE (
        (SELECT coalesce(max(src_order), 0) FROM activities WHERE athlete_id = s.athlete_id)
            + row_number() OVER (PARTITION BY athlete_id ORDER BY src_order) AS src_order),
    'inserted'
FROM source s
ANTI JOIN activities USING (athlete_id, activity_id)
ANTI JOIN (SELECT * FROM activities WHERE activity_id IS NULL) USING (athlete_id, started_at)
