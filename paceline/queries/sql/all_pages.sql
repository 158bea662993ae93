-- The pages of the refresh run and of the landed fetches together.
-- uses: run_pages=listing_pages, landed_pages
SELECT 'run ' || fetch_id AS fetch_id, athlete_id, page_no, http_status, body FROM run_pages
UNION ALL
SELECT 'landed ' || fetch_id, athlete_id, page_no, http_status, body FROM landed_pages
