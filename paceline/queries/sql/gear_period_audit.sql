WITH bounded AS (
    SELECT *, coalesce(valid_from, '-infinity') AS since, coalesce(valid_to, 'infinity') AS till
    FROM gear_periods
), compared AS (
    SELECT *, (
        SELECT max(e.till) FROM bounded e
        WHERE e.athlete_id = p.athlete_id AND e.activity_type = p.activity_type
            AND e.since < e.till AND p.since < p.till
            AND (e.since, e.period_id) < (p.since, p.period_id)
    ) AS reach
    FROM bounded p
)
SELECT period_id, athlete_id, activity_type, valid_from, valid_to, gear,
    CASE
        WHEN activity_type IS NULL THEN 'untyped'
        WHEN till <= since THEN 'empty'
        WHEN since < reach THEN 'overlaps'
        WHEN since > reach THEN 'after_gap'
    END AS problem,
    nullif(reach, 'infinity') AS covered_until
FROM compared
WHERE problem IS NOT NULL
