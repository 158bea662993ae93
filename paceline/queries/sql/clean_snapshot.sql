-- uses: cleaned
SELECT athlete_id, src_order, activity_id, started_at, activity_name, activity_type, distance_km,
    elevation_m, moving_s, speed_kmh, heart_rate, watts, gear, calories, category, year,
    day_of_year, week_start
FROM cleaned
