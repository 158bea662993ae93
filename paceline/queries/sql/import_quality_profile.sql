-- uses: numbers, parse_import_dates
WITH checked AS (
    SELECT athlete_id, src_order, field_name, raw, amount IS NOT NULL AS is_valid FROM numbers
    UNION ALL
    SELECT athlete_id, src_order, 'date_text', date_text, started_at IS NOT NULL
    FROM texts JOIN parse_import_dates USING (athlete_id, src_order)
)
SELECT athlete_id, field_name, count(*) AS n_rows,
    count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (is_valid) AS n_valid,
    n_rows - n_blank - n_valid AS n_invalid,
    arg_min(raw, src_order) FILTER (NOT is_blank AND NOT is_valid) AS first_invalid
FROM (SELECT *, regexp_full_match(coalesce(raw, ''), '[\s\v]*') AS is_blank FROM checked)
GROUP BY athlete_id, field_name
