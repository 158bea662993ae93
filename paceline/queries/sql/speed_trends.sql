-- uses: cleaned
SELECT athlete_id, activity_type, count(*) AS sessions, avg(kmh) AS mean_kmh,
    if(abs(regr_slope(kmh, t)) < 1e-9, 0, regr_slope(kmh, t)) AS kmh_per_year,
    regr_intercept(kmh, t) AS kmh_at_as_of
FROM (
    SELECT *, distance_km * 3600 / moving_s AS kmh,
        (activity_date - DATE '2025-08-01') / 365.25 AS t
    FROM cleaned
    WHERE distance_km > 0 AND moving_s > 0
        AND activity_type IN ('Fietsrit', 'Wandelen', 'Hardlopen')
)
GROUP BY athlete_id, activity_type
HAVING count(DISTINCT activity_date) >= 10
