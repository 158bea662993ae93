-- uses: year_over_year, yearly_totals
WITH units (measure, unit) AS (
    VALUES ('sessions', ''), ('distance_km', ' km'), ('hours', ' u'), ('calories', ' kcal'),
        ('elevation_m', ' m')
), figures AS (
    SELECT y.*, unit, t.moving_s, floor(round(t.moving_s, 6) / 60)::BIGINT AS whole_minutes
    FROM year_over_year y JOIN yearly_totals t USING (athlete_id, year) JOIN units USING (measure)
)
SELECT athlete_id, year, measure,
    CASE measure
        WHEN 'sessions' THEN total::BIGINT::VARCHAR
        WHEN 'hours' THEN
            if(moving_s > 0, printf('%du %02dm', whole_minutes // 60, whole_minutes % 60), '-')
        ELSE if(round(total, 6) < 0, '-', '')
            || format('{:,}', printf('%.0f', abs(round(total, 6)))::BIGINT) || unit
    END AS total_label,
    printf('%s %.1f%s', if(direction = 'up', '▲', '▼'), abs(diff), unit) AS diff_label
FROM figures
