-- The distinct pages of the refresh run, in which each athlete has one fetch.
SELECT DISTINCT athlete_id AS fetch_id, athlete_id, page_no, http_status, body FROM page_responses
