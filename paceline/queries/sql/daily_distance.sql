-- uses: cleaned
SELECT athlete_id, year, day_of_year, sum(distance_km) AS day_km FROM cleaned GROUP BY ALL
