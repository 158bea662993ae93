-- uses: log=log_to_date, streak_runs
SELECT athlete_id, grain, run_length,
    coalesce(max(run_length) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS best_before,
    run_length + 1 > best_before AS would_set_record
FROM streak_runs
WINDOW w AS (PARTITION BY athlete_id, grain ORDER BY run_start)
QUALIFY lead(run_start) OVER w IS NULL AND run_length >= 2
    AND run_end = if(grain = 'day', DATE '2025-07-31', DATE '2025-07-28')
