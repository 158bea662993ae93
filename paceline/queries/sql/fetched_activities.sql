-- uses: listed
SELECT * EXCLUDE (fetch_id) FROM listed
