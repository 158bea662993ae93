-- uses: log=refresh_snapshot, year_over_year, fetch_audit
SELECT *, athlete_id IN (SELECT athlete_id FROM fetch_audit WHERE verdict = 'ok') AS refreshed
FROM year_over_year
