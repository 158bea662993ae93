-- uses: cleaned
SELECT athlete_id, 'day' AS grain, activity_date AS period FROM cleaned
UNION
SELECT athlete_id, 'week', week_start FROM cleaned
