-- uses: cleaned
WITH members AS (
    SELECT athlete_id, date_trunc('month', min(activity_date))::DATE AS cohort_month
    FROM cleaned
    GROUP BY athlete_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, activity_date)::INT AS months_since,
    count(DISTINCT athlete_id) AS active_athletes, cohort_size,
    active_athletes / cohort_size AS retention
FROM cleaned JOIN members USING (athlete_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
