-- uses: cleaned
WITH active_days AS (
    SELECT athlete_id, activity_date, count(*) AS sessions, sum(distance_km) AS km,
        sum(moving_s) / 3600 AS h
    FROM cleaned
    GROUP BY ALL
)
SELECT d.athlete_id, d.activity_date, d.sessions,
    sum(e.km) FILTER (d.activity_date - e.activity_date < 7) AS km_7d,
    sum(e.h) FILTER (d.activity_date - e.activity_date < 7) AS hours_7d,
    sum(e.km) AS km_28d,
    sum(e.h) AS hours_28d,
    if(hours_28d > 0, hours_7d / (hours_28d / 4), NULL) AS load_ratio
FROM active_days d
JOIN active_days e ON e.athlete_id = d.athlete_id
    AND e.activity_date BETWEEN d.activity_date - 27 AND d.activity_date
GROUP BY d.athlete_id, d.activity_date, d.sessions
