-- uses: walked_pages
WITH elements AS (
    SELECT athlete_id, unnest(json_extract(doc, '$[*]')) AS item FROM walked_pages
), fields AS (
    SELECT athlete_id, unnest(json_keys(item)) AS field_name, unnest(json_type(item, '$.*')) AS kind
    FROM elements
)
SELECT field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records,
    count(DISTINCT athlete_id) AS athletes,
    count(*) / (SELECT count(*) FROM elements) AS share,
    field_name IN (
        'id', 'name', 'type', 'start_date_local', 'distance', 'moving_time', 'average_speed',
        'total_elevation_gain', 'average_heartrate', 'average_watts', 'gear_id') AS is_used
FROM fields
GROUP BY 1, 2
