-- Every text record with what each date form makes of it.
-- uses: texts
WITH tokenized AS (
    SELECT *,
        regexp_replace(date_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        replace(bare, '/', '-') AS dashed,
        regexp_full_match(dashed, '\d\d?-\d\d?-\d{4}( \d\d:\d\d(:\d\d)?)?') AS is_numeric,
        regexp_extract_all(
            regexp_replace(lower(date_text), '[^a-z0-9:\t-\r\x85\pZ]', '', 'g'), '[a-z0-9:]+')
            AS tokens,
        list_position(split('jan feb mrt apr mei jun jul aug sep okt nov dec', ' '), tokens[2][:3])
            AS dutch_month
    FROM texts
)
SELECT *,
    if(regexp_full_match(tokens[3], '\d{4}'), try_strptime(
        concat_ws(' ', tokens[1], coalesce(dutch_month, 1), tokens[3], 12), '%d %m %Y %H'), NULL)
        AS as_dutch,
    if(regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\dZ?)?'), try_strptime(
        replace(rtrim(bare, 'Z'), 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']), NULL) AS as_iso,
    try_strptime(bare, '%b %d, %Y, %I:%M:%S %p') AS as_english,
    if(is_numeric, try_strptime(dashed, ['%m-%d-%Y', '%m-%d-%Y %H:%M', '%m-%d-%Y %H:%M:%S']), NULL)
        AS as_month_first,
    if(is_numeric, try_strptime(dashed, ['%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S']), NULL)
        AS as_day_first
FROM tokenized
