-- uses: sound_fetches, listed
WITH sightings AS (
    SELECT * FROM listed JOIN sound_fetches USING (fetch_id, athlete_id)
    QUALIFY row_number() OVER (PARTITION BY fetch_id, activity_id ORDER BY src_order) = 1
), versions AS (
    SELECT athlete_id, activity_id, started_at, activity_name, activity_type, distance_km, moving_s,
        series, min(fetched_at) AS valid_from, max(fetch_no) + 1 AS fetch_no
    FROM (
        SELECT *, fetch_no - row_number() OVER (
            PARTITION BY athlete_id, activity_id, started_at, activity_name, activity_type,
                distance_km, moving_s
            ORDER BY fetch_no) AS series
        FROM sightings
    )
    GROUP BY ALL
)
SELECT athlete_id, activity_id,
    (row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetch_no))::INT AS version_no,
    v.started_at, v.activity_name, v.activity_type, v.distance_km, v.moving_s, valid_from,
    closing.fetched_at AS valid_to,
    CASE
        WHEN again.fetch_id IS NOT NULL THEN 'edited'
        WHEN closing.fetch_id IS NOT NULL THEN 'unlisted'
    END AS closed_by
FROM versions v
LEFT JOIN sound_fetches closing USING (athlete_id, fetch_no)
LEFT JOIN sightings again USING (athlete_id, activity_id, fetch_no)
