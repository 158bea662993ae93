-- uses: numbers
SELECT athlete_id, src_order,
    coalesce(max(amount) FILTER (field_name = 'distance_text'), 0) AS distance_km,
    coalesce(max(amount) FILTER (field_name = 'elevation_text'), 0) AS elevation_m,
    coalesce(max(amount) FILTER (field_name = 'moving_text'), 0) AS moving_s,
    coalesce(max(amount) FILTER (field_name = 'speed_text'), 0) AS speed_kmh,
    max(amount) FILTER (field_name = 'heart_rate_text') AS heart_rate,
    max(amount) FILTER (field_name = 'watts_text') AS watts,
    coalesce(max(amount) FILTER (field_name = 'calories_text'), 0) AS calories
FROM numbers
GROUP BY ALL
