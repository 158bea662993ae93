-- The sessions of every sound landed fetch.
-- uses: listing_pages=landed_pages, listed
SELECT * FROM listed
