-- uses: active_periods
WITH steps AS (
    SELECT *, if(grain = 'day', 1, 7) AS step,
        period - lag(period) OVER (PARTITION BY athlete_id, grain ORDER BY period) AS gap
    FROM active_periods
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > step) OVER (PARTITION BY athlete_id, grain ORDER BY period) AS n
    FROM steps
)
SELECT athlete_id, grain, min(period) AS run_start, max(period + step - 1) AS run_end,
    count(*) AS run_length
FROM numbered
GROUP BY athlete_id, grain, n
