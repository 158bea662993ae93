-- uses: resolve_gear_names
WITH matched AS (
    SELECT f.athlete_id, f.src_order, f.started_at, p.period_id, p.gear AS own_gear,
        CASE
            WHEN p.period_id IS NOT NULL THEN 'period'
            WHEN f.activity_type IN ('Fietsrit', 'Virtuele fietsrit') THEN 'default'
            ELSE 'gear_id'
        END AS origin
    FROM fetched_activities f
    LEFT JOIN gear_periods p ON p.athlete_id = f.athlete_id AND p.activity_type = f.activity_type
        AND coalesce(p.valid_from <= f.started_at, true)
        AND coalesce(f.started_at < p.valid_to, true)
    QUALIFY row_number() OVER (
        PARTITION BY f.athlete_id, f.src_order
        ORDER BY p.valid_from DESC NULLS LAST, p.period_id DESC) = 1
)
SELECT athlete_id, src_order,
    CASE origin
        WHEN 'period' THEN own_gear
        WHEN 'default' THEN if(started_at < '2025-05-09', 'Proracer', 'Merida Scultura 5000')
        ELSE named.gear
    END AS gear,
    origin, period_id
FROM matched JOIN resolve_gear_names named USING (athlete_id, src_order)
