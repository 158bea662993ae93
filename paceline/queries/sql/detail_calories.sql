SELECT athlete_id, activity_id,
    count(DISTINCT response_id) OVER (PARTITION BY athlete_id, activity_id) AS attempts,
    http_status,
    CASE
        WHEN http_status = 200 AND json_type(doc) = 'OBJECT' THEN 'success'
        WHEN http_status = 429 THEN 'limited'
        ELSE 'failed'
    END AS outcome,
    if(outcome = 'success', coalesce((doc ->> 'calories')::DOUBLE, 0), NULL) AS calories
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM detail_responses)
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, activity_id ORDER BY fetched_at DESC, response_id DESC) = 1
