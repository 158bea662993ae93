-- uses: texts=read_csv_logs, log=typed_texts, yearly_report
SELECT * FROM yearly_report
