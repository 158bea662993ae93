-- uses: calorie_cache=csv_calorie_cache, refreshed_rows
SELECT * EXCLUDE (activity_id) REPLACE (
    nullif(activity_name, '') AS activity_name,
    nullif(activity_type, '') AS activity_type,
    moving_s::BIGINT AS moving_s,
    nullif(gear, '') AS gear)
FROM refreshed_rows
