-- uses: typed_texts
WITH actions AS (
    SELECT athlete_id, src_order, started_at,
        CASE
            WHEN started_at IS NULL THEN 'undated'
            WHEN EXISTS (
                SELECT 1 FROM activities a
                WHERE a.athlete_id = t.athlete_id AND a.started_at::DATE = t.started_at::DATE
                    AND a.activity_type IS NOT DISTINCT FROM t.activity_type
                    AND coalesce(a.moving_s, 0) = t.moving_s
            ) THEN 'known'
            WHEN src_order > min(src_order) OVER (
                PARTITION BY athlete_id, started_at::DATE, activity_type, moving_s) THEN 'repeat'
            ELSE 'inserted'
        END AS action
    FROM typed_texts t
)
SELECT *,
    if(action = 'inserted',
        (SELECT coalesce(max(src_order), 0) FROM activities WHERE athlete_id = actions.athlete_id)
            + row_number() OVER (PARTITION BY athlete_id, action ORDER BY src_order),
        NULL) AS new_src_order
FROM actions
