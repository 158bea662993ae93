WITH RECURSIVE pairs AS (
    SELECT a.athlete_id, b.athlete_id AS partner_id
    FROM activities a JOIN activities b USING (started_at, activity_type, activity_name)
    WHERE a.athlete_id <> b.athlete_id
    GROUP BY ALL
    HAVING count(DISTINCT started_at::DATE) >= 2
), reached AS (
    SELECT athlete_id, athlete_id AS member_id FROM pairs
    UNION
    SELECT r.athlete_id, p.partner_id FROM reached r JOIN pairs p ON p.athlete_id = r.member_id
)
SELECT athlete_id, min(member_id) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM pairs p WHERE p.athlete_id = reached.athlete_id) AS partners
FROM reached
GROUP BY athlete_id
