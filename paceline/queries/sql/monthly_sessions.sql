-- uses: cleaned
SELECT athlete_id, year, category, month, count(*) AS sessions FROM cleaned GROUP BY ALL
