-- The dated sessions with filled measures, calendar fields, speeds in km/h and cleaned gear.
-- uses: categorized
WITH dated AS (
    SELECT *,
        started_at::DATE AS activity_date,
        avg(coalesce(speed_kmh, 0)) OVER (PARTITION BY athlete_id) AS mean_speed,
        category = 'Mountainbike' AND started_at >= TIMESTAMP '2022-09-01' AS overridden
    FROM categorized
    WHERE started_at IS NOT NULL
)
SELECT * REPLACE (
        coalesce(distance_km, 0) AS distance_km,
        coalesce(elevation_m, 0) AS elevation_m,
        coalesce(moving_s, 0) AS moving_s,
        coalesce(calories, 0) AS calories,
        coalesce(if(mean_speed < 10, speed_kmh * 3.6, speed_kmh), 0) AS speed_kmh,
        CASE
            WHEN overridden OR contains(lower(gear), 'merida') THEN 'Trek E-MTB'
            WHEN gear IN ('nan', 'None') OR contains(lower(gear), 'proracer') THEN NULL
            ELSE nullif(regexp_replace(gear, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
        END AS gear
    ),
    year(started_at)::INT AS year,
    month(started_at)::INT AS month,
    dayofyear(started_at)::INT AS day_of_year,
    hour(started_at)::INT AS hour,
    (isodow(started_at) - 1)::INT AS weekday,
    date_trunc('week', activity_date - 1)::DATE + 1 AS week_start
FROM dated
