SELECT athlete_id, row_number() OVER (PARTITION BY athlete_id ORDER BY src_order) AS record_no,
    started_at, nullif(activity_name, '') AS activity_name,
    nullif(activity_type, '') AS activity_type, distance_km, elevation_m,
    trunc(moving_s)::BIGINT AS moving_s, speed_kmh, heart_rate, watts, nullif(gear, '') AS gear,
    calories
FROM activities
