-- The sessions of every sound fetch.
-- uses: verdicts
WITH elements AS (
    SELECT fetch_id, p.athlete_id, page_no, unnest(json_extract(doc, '$[*]')) AS item,
        unnest(range(p.n_records)) AS item_no
    FROM walked_pages p JOIN verdicts USING (fetch_id)
    WHERE is_read AND verdict = 'ok'
)
SELECT fetch_id, athlete_id,
    row_number() OVER (PARTITION BY fetch_id ORDER BY page_no, item_no) AS src_order,
    (item ->> 'id')::BIGINT AS activity_id,
    strptime(item ->> 'start_date_local', '%Y-%m-%dT%H:%M:%SZ') AS started_at,
    item ->> 'name' AS activity_name,
    CASE
        WHEN kind IN ('Ride', 'GravelRide', 'MountainBikeRide', 'E-BikeRide', 'Velomobile')
            THEN 'Fietsrit'
        WHEN kind = 'VirtualRide' THEN 'Virtuele fietsrit'
        WHEN kind IN ('Walk', 'Hike') THEN 'Wandelen'
        WHEN kind = 'Run' THEN 'Hardlopen'
        WHEN kind = 'Swim' THEN 'Zwemmen'
        WHEN kind = 'WeightTraining' THEN 'Krachttraining'
        WHEN kind = 'Workout' THEN 'Training'
        ELSE kind
    END AS activity_type,
    (item ->> 'distance')::DOUBLE / 1000 AS distance_km,
    coalesce((item ->> 'total_elevation_gain')::DOUBLE, 0) AS elevation_m,
    (item ->> 'moving_time')::DOUBLE AS moving_s,
    (item ->> 'average_speed')::DOUBLE * 3.6 AS speed_kmh,
    (item ->> 'average_heartrate')::DOUBLE AS heart_rate,
    (item ->> 'average_watts')::DOUBLE AS watts,
    nullif(item ->> 'gear_id', '') AS gear_id
FROM (SELECT *, item ->> 'type' AS kind FROM elements)
