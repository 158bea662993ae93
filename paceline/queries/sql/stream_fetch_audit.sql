-- uses: listing_pages=landed_pages, verdicts
SELECT fetch_id, athlete_id, fetched_at, verdict, pages_read, n_records
FROM verdicts JOIN (SELECT DISTINCT fetch_id, fetched_at FROM landed_fetches) USING (fetch_id)
