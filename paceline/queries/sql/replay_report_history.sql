-- uses: cleaned
WITH days AS (
    SELECT athlete_id, year, unnest(generate_series(min(activity_date),
        least(make_date(year, 12, 31), DATE '2025-08-01'), INTERVAL 1 DAY))::DATE AS report_date
    FROM cleaned
    GROUP BY athlete_id, year
), totals AS (
    SELECT d.athlete_id, report_date, d.year - s.year AS years_back, count(*) AS sessions,
        sum(distance_km) AS distance_km, sum(moving_s) / 3600 AS hours, sum(calories) AS calories,
        sum(elevation_m) AS elevation_m
    FROM days d JOIN cleaned s ON s.athlete_id = d.athlete_id
        AND s.year IN (d.year, d.year - 1) AND s.day_of_year <= dayofyear(report_date)
    GROUP BY ALL
), periods AS (
    SELECT athlete_id, activity_date, unnest([1, 7]) AS step,
        unnest([activity_date, week_start]) AS period
    FROM cleaned
), islands AS (
    SELECT athlete_id, step, period, min(activity_date) AS known_from,
        period - step * (row_number() OVER (PARTITION BY athlete_id, step ORDER BY period))::INT
            AS island
    FROM periods
    GROUP BY athlete_id, step, period
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, step, island ORDER BY period) AS run
    FROM islands
), streaks AS (
    SELECT athlete_id, report_date,
        arg_max(run - (period < report_date - 1)::INT, period) FILTER (step = 1) AS day_streak,
        arg_max(if(report_date < period + 14, run, 0), period) FILTER (step = 7) AS week_streak,
        max(run) FILTER (step = 1) AS record_day_streak,
        max(run) FILTER (step = 7) AS record_week_streak
    FROM days JOIN runs USING (athlete_id)
    WHERE known_from <= report_date
    GROUP BY ALL
)
SELECT own.* EXCLUDE (years_back), coalesce(base.sessions, 0) AS base_sessions,
    coalesce(base.distance_km, 0) AS base_distance_km, coalesce(base.hours, 0) AS base_hours,
    coalesce(base.calories, 0) AS base_calories, coalesce(base.elevation_m, 0) AS base_elevation_m,
    streaks.* EXCLUDE (athlete_id, report_date)
FROM (FROM totals WHERE years_back = 0) own
LEFT JOIN (FROM totals WHERE years_back = 1) base USING (athlete_id, report_date)
JOIN streaks USING (athlete_id, report_date)
