-- uses: cleaned
SELECT athlete_id, src_order, category, gear, overridden FROM cleaned
