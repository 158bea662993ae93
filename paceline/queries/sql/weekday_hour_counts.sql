-- uses: cleaned
SELECT athlete_id, year, weekday, hour, count(*) AS sessions FROM cleaned GROUP BY ALL
