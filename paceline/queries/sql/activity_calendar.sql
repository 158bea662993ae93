-- uses: cleaned
SELECT athlete_id, src_order, activity_date, year, month, day_of_year, hour, weekday, week_start
FROM cleaned
