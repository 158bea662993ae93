-- uses: cleaned
WITH zoned AS (
    SELECT athlete_id, year,
        CASE
            WHEN heart_rate IS NULL OR heart_rate = 0 THEN 'Onbekend'
            WHEN heart_rate < coalesce(z1_below, 135) THEN 'Z1 Herstel'
            WHEN heart_rate < coalesce(z2_below, 152) THEN 'Z2 Duur'
            WHEN heart_rate < coalesce(z3_below, 168) THEN 'Z3 Tempo'
            WHEN heart_rate < coalesce(z4_below, 180) THEN 'Z4 Drempel'
            ELSE 'Z5 Max'
        END AS zone,
        count(*) AS sessions,
        sum(moving_s) / 3600 AS hours
    FROM cleaned LEFT JOIN athlete_zones USING (athlete_id)
    GROUP BY ALL
)
SELECT *, if(sum(hours) OVER w > 0, hours / sum(hours) OVER w, NULL) AS time_share
FROM zoned
WINDOW w AS (PARTITION BY athlete_id, year)
