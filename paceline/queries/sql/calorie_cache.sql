SELECT athlete_id, started_at, last(calories ORDER BY src_order) AS calories, count(*) AS n_rows
FROM activities
WHERE started_at IS NOT NULL AND calories > 0
GROUP BY athlete_id, started_at
