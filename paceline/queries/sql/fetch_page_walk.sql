-- uses: walked_pages
SELECT athlete_id, page_no, outcome, n_records, records_before, is_read FROM walked_pages
