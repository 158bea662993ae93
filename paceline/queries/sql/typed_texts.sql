-- The text records as rows of the log.
-- uses: parse_import_dates, coerce_import_measures
SELECT athlete_id, src_order, NULL::BIGINT AS activity_id, started_at, activity_name, activity_type,
    distance_km, elevation_m, moving_s, speed_kmh, heart_rate, watts, gear, calories
FROM texts
JOIN parse_import_dates USING (athlete_id, src_order)
JOIN coerce_import_measures USING (athlete_id, src_order)
