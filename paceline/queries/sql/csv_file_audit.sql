-- uses: csv_fields
WITH shapes AS (
    SELECT athlete_id, max(record_no) AS records, max(field_no) AS widest,
        bool_or(is_unclosed) AS is_cut_off, list(field) FILTER (record_no = 0) AS header
    FROM csv_fields
    GROUP BY athlete_id
), checked AS (
    SELECT *, list_filter(
        ['Datum van activiteit', 'Naam activiteit', 'Activiteitstype', 'Afstand', 'Beweegtijd',
            'Gemiddelde snelheid', 'Gemiddelde hartslag'],
        lambda required: NOT list_contains(header, required))[1] AS first_missing
    FROM shapes
)
SELECT athlete_id,
    CASE
        WHEN records IS NULL THEN 'empty'
        WHEN first_missing IS NOT NULL THEN 'missing_column'
        WHEN is_cut_off OR widest > len(header) THEN 'malformed'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', records, NULL) AS n_records,
    first_missing
FROM csv_files LEFT JOIN checked USING (athlete_id)
