-- Which lines pass their guards, and how many rows those save.
-- uses: risk_class_map, occupation_class_check, ltc_variant_check
WITH bad AS (
    SELECT line, row_count FROM risk_class_map WHERE is_unknown
    UNION ALL SELECT 'di', row_count FROM occupation_class_check WHERE is_malformed
), findings AS (
    SELECT
        line,
        (SELECT coalesce(sum(row_count), 0) FROM bad WHERE line = l.line)::BIGINT AS bad_code_rows,
        if(line = 'perm', (SELECT count(*) FROM ltc_variant_check), 0) AS ltc_variants,
        (SELECT count(*) FROM kept_policies WHERE line = l.line) AS kept
    FROM unnest(['perm', 'term', 'ntl', 'di', 'fa', 'va']) AS l(line)
)
SELECT
    line, bad_code_rows, ltc_variants,
    bad_code_rows = 0 AND ltc_variants <= 1 AS published,
    if(published, kept, NULL) AS saved_rows
FROM findings
