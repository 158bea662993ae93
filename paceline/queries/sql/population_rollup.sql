-- uses: cleaned
SELECT coalesce(month_text, year::VARCHAR, 'all') AS period, coalesce(sport, 'all') AS category,
    count(*) AS sessions, count(DISTINCT athlete_id) AS athletes, sum(distance_km) AS distance_km,
    sum(moving_s) / 3600 AS hours, sum(calories) AS calories
FROM (SELECT *, category AS sport, strftime(started_at, '%Y-%m') AS month_text FROM cleaned)
GROUP BY ROLLUP (year, month_text), ROLLUP (sport)
HAVING count(*) > 0
