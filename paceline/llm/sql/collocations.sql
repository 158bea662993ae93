WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
        FROM pieces, range(1, 5) sizes(size)
    )
    GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, size, string_split(phrase, ' ') AS words, f AS a
    FROM counts WHERE size >= 2 AND f >= 30
), contained AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 4) firsts(i), range(2, 5) lasts(j)
    WHERE i < j AND j <= size AND j - i + 1 < size
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS first_part,
        array_to_string(words[k + 1:], ' ') AS rest
    FROM candidates LEFT JOIN contained USING (lang, phrase), range(1, 4) places(k)
    WHERE k < size AND 100 * coalesce(longer, 0) < 80 * a
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, firsts.f AS l, rests.f AS r,
        (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts firsts ON firsts.lang = cuts.lang AND firsts.phrase = first_part
    JOIN counts rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
