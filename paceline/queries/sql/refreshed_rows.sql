-- The fetched sessions as complete rows of the log.
-- uses: assign_gear_by_date, enrich_calories
SELECT f.* EXCLUDE (gear_id), g.gear, c.calories
FROM fetched_activities f
JOIN assign_gear_by_date g USING (athlete_id, src_order)
JOIN enrich_calories c USING (athlete_id, src_order)
