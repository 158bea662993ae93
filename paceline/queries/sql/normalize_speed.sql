-- uses: cleaned
SELECT athlete_id, src_order, mean_speed, mean_speed < 10 AS converted, speed_kmh FROM cleaned
