-- uses: cleaned
WITH odometers AS (
    SELECT athlete_id, src_order, gear, started_at,
        floor(round(sum(distance_km) OVER w, 6) / 500)::BIGINT * 500 AS milestone_km,
        round(sum(distance_km) OVER w, 6) AS odometer_km,
        row_number() OVER w AS sessions_so_far
    FROM cleaned
    WHERE gear IS NOT NULL AND distance_km > 0
    WINDOW w AS (PARTITION BY athlete_id, gear ORDER BY started_at, src_order)
)
SELECT * FROM odometers
QUALIFY milestone_km
    > lag(milestone_km, 1, 0) OVER (PARTITION BY athlete_id, gear ORDER BY sessions_so_far)
