SELECT athlete_id, src_order, heart_rate,
    CASE
        WHEN heart_rate IS NULL OR heart_rate = 0 THEN 'Onbekend'
        WHEN heart_rate < 135 THEN 'Z1 Herstel'
        WHEN heart_rate < 152 THEN 'Z2 Duur'
        WHEN heart_rate < 168 THEN 'Z3 Tempo'
        WHEN heart_rate < 180 THEN 'Z4 Drempel'
        ELSE 'Z5 Max'
    END AS zone
FROM activities
