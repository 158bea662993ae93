-- uses: record_values
WITH records AS (
    SELECT * FROM record_values
    WHERE measure <> 'speed_kmh'
    QUALIFY value > coalesce(max(value) OVER (
        PARTITION BY athlete_id, category, measure ORDER BY started_at, src_order
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT athlete_id, category, measure, (row_number() OVER w)::INT AS record_no, value, started_at,
    src_order, lag(value) OVER w AS previous_value,
    (lead(started_at::DATE) OVER w - started_at::DATE)::INT AS days_stood
FROM records
WINDOW w AS (PARTITION BY athlete_id, category, measure ORDER BY started_at, src_order)
