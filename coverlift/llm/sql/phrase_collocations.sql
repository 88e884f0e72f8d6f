-- Each language's 2,000 firmest phrases of two to four words, from a plain count of all of them.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS f
    FROM (
        SELECT lang, size, unnest([
            array_to_string(words[start : start + size - 1], ' ') FOR start IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM (SELECT *, unnest(range(1, 5)) AS size FROM pieces)
    )
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS MATERIALIZED (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30),
inside AS (
    SELECT lang, f, unnest([
        array_to_string(words[start : start + part - 1], ' ') FOR start IN range(1, size - part + 2)
    ]) AS phrase
    FROM (SELECT lang, f, size, words, unnest(range(2, size)) AS part FROM candidates)
),
scored AS (
    SELECT
        whole.lang, whole.phrase, whole.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS cut FROM candidates) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.phrase = array_to_string(words[1 : cut], ' ')
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.phrase = array_to_string(words[cut + 1 :], ' ')
    WHERE NOT EXISTS (
        FROM inside WHERE inside.lang = whole.lang AND inside.phrase = whole.phrase AND 100 * inside.f >= 80 * whole.f
    )
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
