WITH athletes AS (
    SELECT athlete_id, count(ratio) AS n_measured, median(ratio) AS median_ratio,
        CASE
            WHEN median_ratio BETWEEN 0.9 AND 1.1 THEN 'kmh'
            WHEN median_ratio BETWEEN 3.24 AND 3.96 THEN 'ms'
            ELSE 'unknown'
        END AS unit,
        avg(coalesce(speed_kmh, 0)) < 10 AS converted
    FROM (
        SELECT *, if(distance_km > 0 AND moving_s > 0 AND speed_kmh > 0,
            distance_km * 3600 / moving_s / speed_kmh, NULL) AS ratio
        FROM activities
        WHERE started_at IS NOT NULL
    )
    GROUP BY athlete_id
)
SELECT *, unit = 'kmh' AND converted OR unit = 'ms' AND NOT converted AS wrong_guess FROM athletes
