-- uses: cleaned
WITH totals AS (
    SELECT year, category, athlete_id, round(sum(distance_km), 6) AS km, count(*) AS sessions
    FROM cleaned
    WHERE category <> 'Padel'
    GROUP BY ALL
), ranked AS (
    SELECT year, category, athlete_id,
        rank() OVER (PARTITION BY year, category ORDER BY km DESC) AS place,
        km AS distance_km, sessions
    FROM totals
    WHERE km > 0
)
SELECT r.*, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p
    ON p.athlete_id = r.athlete_id AND p.category = r.category AND p.year = r.year - 1
WHERE r.place <= 10
