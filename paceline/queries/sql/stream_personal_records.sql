-- uses: personal_records
SELECT athlete_id, category, measure, place, value, started_at, src_order
FROM personal_records
WHERE period = 'all' AND measure <> 'speed_kmh'
