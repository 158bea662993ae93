-- uses: sound_fetches, listed
SELECT athlete_id, activity_id, fetch_id, fetched_at AS first_seen_at, started_at, activity_type,
    distance_km, (fetched_at::DATE - started_at::DATE)::INT AS days_late
FROM listed
JOIN sound_fetches USING (fetch_id, athlete_id)
ANTI JOIN activities USING (athlete_id, activity_id)
QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetch_no, src_order) = 1
