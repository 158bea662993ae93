-- The dated rows that survive deduplication.
-- uses: dedupe_activities
FROM activities SEMI JOIN dedupe_activities USING (athlete_id, src_order)
WHERE started_at IS NOT NULL
