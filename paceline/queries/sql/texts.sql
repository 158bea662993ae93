-- The text records to be typed. Statements for CSV logs put their records in its place.
SELECT * FROM import_rows
