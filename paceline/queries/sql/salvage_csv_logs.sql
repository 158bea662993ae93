-- uses: csv_file_audit
WITH files AS (
    SELECT athlete_id, verdict, regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10) AS text,
        regexp_extract(text, '^(?:\r?\n)*([^\n]*)', 1) AS first_line,
        if(verdict <> 'ok' AND len(string_split(first_line, ';')) > len(string_split(first_line, ',')),
            ';', ',') AS separator
    FROM csv_files JOIN csv_file_audit USING (athlete_id)
), tokens AS (
    SELECT athlete_id, verdict, separator, unnest(pieces) AS token,
        generate_subscripts(pieces, 1) AS token_no
    FROM (
        SELECT *, if(separator = ';',
            regexp_extract_all(text, '"(?:[^"]|"")*(?:"\r?[;\n]|$)|[^;\n]*[;\n]'),
            regexp_extract_all(text, '"(?:[^"]|"")*(?:"\r?[,\n]|$)|[^,\n]*[,\n]')) AS pieces
        FROM files
    )
), placed AS (
    SELECT *, regexp_replace(token, '([,;]|\r?\n)$', '') AS raw,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY athlete_id ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), filled AS (
    SELECT * FROM placed QUALIFY raw <> '' OR count(*) OVER (PARTITION BY athlete_id, line_no) > 1
), fields AS (
    SELECT athlete_id, verdict,
        dense_rank() OVER (PARTITION BY athlete_id ORDER BY line_no) - 1 AS src_order,
        row_number() OVER (PARTITION BY athlete_id, line_no ORDER BY token_no) AS field_no,
        nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '') AS field,
        regexp_full_match(token, '"(?:[^"]|"")*') AS is_unclosed
    FROM filled
), shapes AS (
    SELECT athlete_id, count(*) AS width, list_has_all(list(coalesce(field, '')),
        ['Datum van activiteit', 'Naam activiteit', 'Activiteitstype', 'Afstand', 'Beweegtijd',
            'Gemiddelde snelheid', 'Gemiddelde hartslag']) AS has_columns
    FROM fields WHERE src_order = 0 GROUP BY athlete_id
), headers AS (
    SELECT athlete_id, field AS header, min(field_no) AS field_no
    FROM fields WHERE src_order = 0 GROUP BY ALL
), outcomes AS (
    SELECT athlete_id, src_order,
        CASE
            WHEN verdict = 'ok' THEN 'intact'
            WHEN NOT has_columns THEN 'missing_column'
            WHEN bool_or(is_unclosed) THEN 'cut_off'
            WHEN count(*) > width THEN 'overlong'
            ELSE 'salvaged'
        END AS outcome
    FROM fields JOIN shapes USING (athlete_id)
    WHERE src_order > 0
    GROUP BY athlete_id, src_order, verdict, has_columns, width
), kept AS (
    SELECT athlete_id, src_order,
        row_number() OVER (PARTITION BY athlete_id ORDER BY src_order) AS record_no,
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
    FROM outcomes JOIN fields USING (athlete_id, src_order) LEFT JOIN headers USING (athlete_id, field_no)
    WHERE outcome IN ('intact', 'salvaged')
    GROUP BY athlete_id, src_order
)
SELECT * FROM outcomes LEFT JOIN kept USING (athlete_id, src_order)
