-- The calories in CSV logs whose date is written exactly as a refresh writes it.
-- uses: texts=read_csv_logs, coerce_import_measures
SELECT athlete_id, try_cast(date_text AS TIMESTAMP) AS started_at,
    last(calories ORDER BY src_order) AS calories
FROM texts JOIN coerce_import_measures USING (athlete_id, src_order)
WHERE calories > 0 AND date_text = strftime(try_cast(date_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
GROUP BY athlete_id, date_text
