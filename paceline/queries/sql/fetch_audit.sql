-- uses: verdicts
SELECT * EXCLUDE (fetch_id) FROM verdicts
