WITH listing_pages AS (
    SELECT athlete_id, fetched_at, http_status FROM page_responses
    UNION ALL
    SELECT athlete_id, fetched_at, unnest(page_list).http_status FROM landed_fetches
), revoked AS (
    SELECT athlete_id, min(fetched_at) AS revoked_at
    FROM listing_pages refusal
    WHERE http_status = 401 AND NOT EXISTS (
        SELECT 1 FROM listing_pages answer
        WHERE answer.athlete_id = refusal.athlete_id AND answer.http_status = 200
            AND answer.fetched_at >= refusal.fetched_at)
    GROUP BY athlete_id
), held AS (
    SELECT 'activities' AS table_name, athlete_id FROM activities
    UNION ALL SELECT 'import_rows', athlete_id FROM import_rows
    UNION ALL SELECT 'csv_files', athlete_id FROM csv_files
    UNION ALL SELECT 'page_responses', athlete_id FROM page_responses
    UNION ALL SELECT 'detail_responses', athlete_id FROM detail_responses
    UNION ALL SELECT 'landed_fetches', athlete_id FROM landed_fetches
    UNION ALL SELECT 'gear_periods', athlete_id FROM gear_periods
    UNION ALL SELECT 'athlete_zones', athlete_id FROM athlete_zones
)
SELECT table_name, athlete_id, revoked_at, count(*) AS rows_before,
    if(revoked_at IS NULL, count(*), 0) AS rows_after
FROM held LEFT JOIN revoked USING (athlete_id)
GROUP BY table_name, athlete_id, revoked_at
