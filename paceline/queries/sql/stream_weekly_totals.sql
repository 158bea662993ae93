-- uses: cleaned
SELECT athlete_id, week_start, count(*) AS sessions,
    count(DISTINCT activity_date)::INT AS active_days, sum(distance_km) AS distance_km,
    sum(moving_s) / 3600 AS hours
FROM cleaned
GROUP BY athlete_id, week_start
