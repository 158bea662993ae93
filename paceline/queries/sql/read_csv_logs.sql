-- uses: csv_file_audit
WITH headers AS (
    SELECT athlete_id, field AS header, min(field_no) AS field_no
    FROM csv_fields
    WHERE record_no = 0
    GROUP BY ALL
)
SELECT athlete_id, record_no AS src_order,
    max(field) FILTER (header = 'Datum van activiteit') AS date_text,
    max(field) FILTER (header = 'Naam activiteit') AS activity_name,
    max(field) FILTER (header = 'Activiteitstype') AS activity_type,
    max(field) FILTER (header = 'Afstand') AS distance_text,
    coalesce(
        max(field) FILTER (header = 'Hoogtemeters'),
        max(field) FILTER (header = 'Hoogteverschil'),
        max(field) FILTER (header = 'Elevatiewinst')) AS elevation_text,
    max(field) FILTER (header = 'Beweegtijd') AS moving_text,
    max(field) FILTER (header = 'Gemiddelde snelheid') AS speed_text,
    max(field) FILTER (header = 'Gemiddelde hartslag') AS heart_rate_text,
    coalesce(
        max(field) FILTER (header = 'Wattage'),
        max(field) FILTER (header = 'Gemiddeld wattage')) AS watts_text,
    max(field) FILTER (header = 'Uitrusting voor activiteit') AS gear,
    max(field) FILTER (header = 'Calorieën') AS calories_text
FROM csv_fields
JOIN csv_file_audit USING (athlete_id)
LEFT JOIN headers USING (athlete_id, field_no)
WHERE record_no > 0 AND verdict = 'ok'
GROUP BY athlete_id, record_no
