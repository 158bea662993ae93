-- uses: categorized
SELECT athlete_id, src_order, category FROM categorized
