-- uses: fetched_activities
SELECT athlete_id, src_order, f.gear_id, n.gear_id IS NOT NULL AS is_known,
    if(is_known, nullif(n.gear, ''), f.gear_id) AS gear
FROM fetched_activities f LEFT JOIN gear_names n ON n.gear_id = f.gear_id
