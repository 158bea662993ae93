-- uses: sound_fetches, listed, cleaned
WITH latest AS (
    SELECT athlete_id, arg_max(fetch_id, fetch_no) AS fetch_id
    FROM sound_fetches
    GROUP BY athlete_id
), current_rows AS (
    SELECT * FROM listed SEMI JOIN latest USING (fetch_id)
    UNION ALL BY NAME
    SELECT * FROM cleaned ANTI JOIN latest USING (athlete_id)
)
SELECT athlete_id, year(started_at)::INT AS year, count(*) AS sessions,
    sum(distance_km) AS distance_km, sum(moving_s) / 3600 AS hours, sum(elevation_m) AS elevation_m,
    fetch_id
FROM current_rows
GROUP BY athlete_id, year(started_at), fetch_id
