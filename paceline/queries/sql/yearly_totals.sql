-- uses: cleaned
SELECT athlete_id, year, count(*) AS sessions, sum(distance_km) AS distance_km,
    sum(moving_s) AS moving_s, sum(calories) AS calories, sum(elevation_m) AS elevation_m,
    (row_number() OVER (PARTITION BY athlete_id ORDER BY year DESC))::INT AS recency
FROM cleaned
GROUP BY athlete_id, year
