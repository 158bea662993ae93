-- uses: active_years, gear_usage, personal_records
WITH careers AS (
    SELECT athlete_id, min(year) AS first_year, max(year) AS last_year, count(*) AS active_years
    FROM active_years
    GROUP BY athlete_id
), garage AS (
    SELECT athlete_id, count(*) AS n, sum(distance_km) AS km,
        max(gear) FILTER (list_no = 1) AS first_gear
    FROM gear_usage
    WHERE period = 'all'
    GROUP BY athlete_id
), best AS (
    SELECT athlete_id,
        max(value) FILTER (is_ride AND measure = 'distance_km') AS longest_ride_km,
        max(value) FILTER (is_ride AND measure = 'moving_s') AS longest_ride_s,
        max(value) FILTER (is_ride AND measure = 'speed_kmh') AS fastest_ride_kmh,
        max(value) FILTER (NOT is_ride AND measure = 'distance_km') AS longest_walk_km,
        max(value) FILTER (NOT is_ride AND measure = 'moving_s') AS longest_walk_s
    FROM (SELECT *, category = 'Mountainbike' AS is_ride FROM personal_records)
    WHERE period = 'all' AND place = 1
    GROUP BY athlete_id
)
SELECT careers.*, coalesce(n, 0) AS gears, coalesce(km, 0) AS gear_km, first_gear,
    longest_ride_km, longest_ride_s, fastest_ride_kmh, longest_walk_km, longest_walk_s
FROM careers LEFT JOIN garage USING (athlete_id) LEFT JOIN best USING (athlete_id)
