-- uses: texts=read_csv_logs, log=typed_texts, clean_snapshot
SELECT * EXCLUDE (activity_id) FROM clean_snapshot
