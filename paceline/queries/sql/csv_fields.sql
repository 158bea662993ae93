-- One row per field of every CSV log. Record 0 is the header.
WITH tokens AS (
    SELECT athlete_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS token_no
    FROM (
        SELECT athlete_id, regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
            '"(?:[^"]|"")*(?:"\r?[,\n]|$)|[^,\n]*[,\n]') AS pieces
        FROM csv_files
    )
), placed AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY athlete_id ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), filled AS (
    SELECT * FROM placed QUALIFY raw <> '' OR count(*) OVER (PARTITION BY athlete_id, line_no) > 1
)
SELECT athlete_id,
    dense_rank() OVER (PARTITION BY athlete_id ORDER BY line_no) - 1 AS record_no,
    row_number() OVER (PARTITION BY athlete_id, line_no ORDER BY token_no) AS field_no,
    nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '') AS field,
    regexp_full_match(token, '"(?:[^"]|"")*') AS is_unclosed
FROM filled
