-- uses: cleaned, gear_usage, personal_records
WITH tabs AS (
    SELECT athlete_id, year, coalesce(year::VARCHAR, 'all') AS period, count(*) AS sessions
    FROM cleaned
    GROUP BY athlete_id, ROLLUP (year)
)
SELECT athlete_id,
    (row_number() OVER (PARTITION BY athlete_id ORDER BY year DESC NULLS LAST))::INT AS tab_no,
    coalesce(year::VARCHAR, 'Carrière') AS label,
    period = '2025' AS is_open,
    if(period = 'all', 0, sessions) AS log_rows,
    coalesce(gears, 0) AS gears,
    coalesce(records, 0) AS records
FROM tabs
LEFT JOIN (SELECT athlete_id, period, count(*) AS gears FROM gear_usage GROUP BY ALL)
    USING (athlete_id, period)
LEFT JOIN (SELECT athlete_id, period, count(*) AS records FROM personal_records GROUP BY ALL)
    USING (athlete_id, period)
