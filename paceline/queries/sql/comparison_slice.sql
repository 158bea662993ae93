-- uses: cleaned
SELECT athlete_id, src_order, started_at, year + 1 AS report_year
FROM cleaned
WHERE NOT (year = 2024 AND day_of_year > 213)
