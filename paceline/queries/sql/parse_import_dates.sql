-- uses: date_readings
SELECT athlete_id, src_order,
    coalesce(as_dutch, as_iso, as_english, as_month_first, as_day_first) AS started_at,
    CASE
        WHEN as_dutch IS NOT NULL THEN 'dutch'
        WHEN as_iso IS NOT NULL THEN 'iso'
        WHEN as_english IS NOT NULL THEN 'english'
        WHEN started_at IS NOT NULL THEN 'numeric'
    END AS form
FROM date_readings
