-- The positive values of rides and walks that can set a record.
-- uses: cleaned
SELECT * FROM (
    SELECT athlete_id, year, category, started_at, src_order,
        unnest(['distance_km', 'moving_s', 'speed_kmh']) AS measure,
        unnest([distance_km, moving_s, speed_kmh]) AS value
    FROM cleaned
)
WHERE value > 0 AND (category = 'Mountainbike' OR category = 'Wandelen' AND measure <> 'speed_kmh')
