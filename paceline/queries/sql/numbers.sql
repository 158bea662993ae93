-- One row per text record and measure field, with the number that it spells, if any.
-- uses: texts
WITH fields AS (
    SELECT athlete_id, src_order, field_name, raw,
        if(field_name IN ('heart_rate_text', 'watts_text'), raw, replace(raw, ',', '.')) AS dotted
    FROM texts UNPIVOT INCLUDE NULLS (raw FOR field_name IN (
        distance_text, elevation_text, moving_text, speed_text, heart_rate_text, watts_text,
        calories_text))
)
SELECT athlete_id, src_order, field_name, raw,
    if(regexp_full_match(dotted, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(dotted AS DOUBLE)), try_cast(dotted AS DOUBLE), NULL) AS amount
FROM fields
