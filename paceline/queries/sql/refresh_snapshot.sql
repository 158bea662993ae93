-- uses: refreshed_rows
SELECT * FROM activities WHERE athlete_id NOT IN (SELECT athlete_id FROM refreshed_rows)
UNION ALL
SELECT * FROM refreshed_rows
