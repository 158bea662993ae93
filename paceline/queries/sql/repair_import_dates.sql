-- uses: parse_import_dates
WITH evidence AS (
    SELECT *,
        coalesce(dutch_month, MAP {'maa': 3, 'mar': 3, 'may': 5, 'oct': 10}[tokens[2][:3]])
            AS real_month,
        if(regexp_full_match(tokens[4], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'), tokens[4], '12:00:00')
            AS real_time,
        count(*) FILTER (form = 'numeric' AND as_month_first IS NULL) OVER w
            > count(*) FILTER (form = 'numeric' AND as_day_first IS NULL) OVER w AS is_day_first
    FROM parse_import_dates JOIN date_readings USING (athlete_id, src_order)
    WINDOW w AS (PARTITION BY athlete_id)
)
SELECT athlete_id, src_order, form, started_at AS old_started_at,
    CASE
        WHEN form = 'dutch' THEN try_strptime(
            tokens[1] || '-' || real_month || '-' || tokens[3] || ' ' || real_time,
            '%d-%m-%Y %H:%M:%S')
        WHEN form = 'numeric' AND is_day_first THEN coalesce(as_day_first, as_month_first)
        ELSE started_at
    END AS new_started_at
FROM evidence
WHERE new_started_at IS DISTINCT FROM started_at
