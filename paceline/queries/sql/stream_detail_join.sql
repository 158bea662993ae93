WITH listings AS (
    SELECT athlete_id, page_no, fetched_at AS listed_at, unnest(ids)::BIGINT AS activity_id,
        generate_subscripts(ids, 1)::INT AS item_no
    FROM (
        SELECT DISTINCT *, json_extract_string(try_cast(body AS JSON), '$[*].id') AS ids
        FROM page_responses
        WHERE http_status = 200
    )
), usable AS (
    SELECT DISTINCT *, try_cast(body AS JSON) AS doc
    FROM detail_responses
    WHERE http_status = 200 AND json_type(doc) = 'OBJECT'
)
SELECT athlete_id, page_no, item_no, response_id, activity_id,
    coalesce((doc ->> 'calories')::DOUBLE, 0) AS calories,
    date_diff('microsecond', listed_at, fetched_at) / 1e6 AS wait_s
FROM listings JOIN usable USING (athlete_id, activity_id)
WHERE wait_s BETWEEN 0 AND 900
