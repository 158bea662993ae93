-- uses: yearly_totals
SELECT athlete_id, year, recency FROM yearly_totals
