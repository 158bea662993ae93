-- The log that reports read. Statements for other jobs put their own log in its place.
SELECT * FROM activities
