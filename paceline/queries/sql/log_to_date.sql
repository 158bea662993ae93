-- The log without what lies after the report date.
SELECT * FROM activities WHERE started_at < TIMESTAMP '2025-08-02'
