SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS calls,
    count(*) FILTER (http_status = 200) AS ok_calls,
    count(*) FILTER (http_status = 429) AS limited_calls,
    count(*) FILTER (http_status NOT IN (200, 429)) AS failed_calls,
    count(DISTINCT athlete_id) FILTER (http_status = 429) AS limited_athletes
FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM (SELECT DISTINCT * FROM detail_responses))
GROUP BY 1
