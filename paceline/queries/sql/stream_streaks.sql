-- uses: streak_runs
SELECT athlete_id, sum(run_length)::BIGINT AS active_days, count(*) AS runs,
    max(run_length) AS longest_days,
    first(run_start ORDER BY run_length DESC, run_start) AS longest_start,
    max(run_end) AS last_day, arg_max(run_length, run_end) AS last_run_days
FROM streak_runs
WHERE grain = 'day'
GROUP BY athlete_id
