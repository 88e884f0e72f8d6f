-- Each document's importance weight against the benchmark, and its rank if it is in the tenth that is drawn.
WITH features AS MATERIALIZED (
    SELECT doc_id, in_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, false AS in_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
),
-- CRC-32 a bit at a time, lowest bit of each byte first; 3988292384 is its reversed polynomial.
buckets AS MATERIALIZED (
    SELECT word, xor(list_reduce(
        list_prepend(4294967295, [get_bit(bits, xor(place, 7)::INT)::BIGINT FOR place IN range(bit_length(bits))]),
        lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384)
    ), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT word, encode(word)::BIT AS bits FROM features)
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (
        SELECT bucket, count_if(NOT in_target)::DOUBLE AS s, count_if(in_target)::DOUBLE AS t
        FROM features JOIN buckets USING (word)
        GROUP BY bucket
    )
),
weights AS (
    SELECT doc_id, count(*) AS counted, sum(gain::BIGINT) AS summed
    FROM features JOIN buckets USING (word) JOIN gains USING (bucket)
    WHERE NOT in_target
    GROUP BY doc_id
),
scores AS (
    SELECT
        doc_id,
        coalesce(counted, 0) AS n_features,
        coalesce(summed, 0)::BIGINT AS weight,
        ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS lot,
        weight + floor(-1000 * ln(-ln((lot + 0.5) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
)
SELECT doc_id, n_features, weight, score, if(n_features >= 20 AND 10 * place <= rivals, place, NULL) AS rank
FROM (
    SELECT *, row_number() OVER (alike ORDER BY score DESC, doc_id) AS place, count(*) OVER alike AS rivals
    FROM scores
    WINDOW alike AS (PARTITION BY n_features >= 20)
)
