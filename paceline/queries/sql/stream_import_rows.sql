-- uses: log=typed_texts, categorized
SELECT athlete_id, src_order, 'log' AS destination, started_at, category, distance_km, moving_s,
    NULL AS rejected_text
FROM categorized
WHERE started_at IS NOT NULL
UNION ALL
SELECT athlete_id, src_order, 'quarantine', NULL, NULL, NULL, NULL, date_text
FROM categorized JOIN texts USING (athlete_id, src_order)
WHERE started_at IS NULL
