-- uses: yearly_totals, year_over_year, category_summary, monthly_year_over_year
-- uses: cumulative_distance, weekday_hour_counts, gear_year_vs_lifetime, personal_records
-- uses: logbook, longest_streaks, current_streaks
SELECT athlete_id, year, sessions, distance_km, moving_s / 3600 AS hours,
    (SELECT diff::BIGINT FROM year_over_year
        WHERE athlete_id = t.athlete_id AND year = t.year AND measure = 'sessions')
        AS sessions_diff,
    (SELECT diff FROM year_over_year
        WHERE athlete_id = t.athlete_id AND year = t.year AND measure = 'distance_km')
        AS distance_diff,
    (SELECT count(*) FROM category_summary
        WHERE athlete_id = t.athlete_id AND year = t.year) AS categories,
    (SELECT sum(sessions)::BIGINT FROM monthly_year_over_year
        WHERE athlete_id = t.athlete_id AND year = t.year) AS monthly_sessions,
    (SELECT arg_max(cumulative_km, day_of_year) FROM cumulative_distance
        WHERE athlete_id = t.athlete_id AND year = t.year) AS curve_km,
    (SELECT max(sessions) FROM weekday_hour_counts
        WHERE athlete_id = t.athlete_id AND year = t.year) AS busiest_cell,
    (SELECT count(*) FROM gear_year_vs_lifetime
        WHERE athlete_id = t.athlete_id AND year = t.year) AS gears,
    (SELECT count(*) FROM personal_records
        WHERE athlete_id = t.athlete_id AND period = t.year::VARCHAR) AS records,
    (SELECT count(*) FROM logbook WHERE athlete_id = t.athlete_id AND year = t.year) AS log_rows,
    (SELECT run_length FROM longest_streaks
        WHERE athlete_id = t.athlete_id AND grain = 'week' AND t.year = 2025)
        AS longest_week_streak,
    (SELECT current_streak FROM current_streaks
        WHERE athlete_id = t.athlete_id AND grain = 'week' AND t.year = 2025)
        AS current_week_streak
FROM yearly_totals t
