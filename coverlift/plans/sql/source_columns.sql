-- The place, rows and nulls of every column of the ten sources.
WITH counted AS (
    SELECT 'demographics' AS source, to_json(t) AS counts
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM demographics) t
    UNION ALL SELECT 'zipincome', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM zipincome) t
    UNION ALL SELECT 'fp_client', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fp_client) t
    UNION ALL SELECT 'riders', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM riders) t
    UNION ALL SELECT 'perm', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM perm) t
    UNION ALL SELECT 'term', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM term) t
    UNION ALL SELECT 'ntl', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ntl) t
    UNION ALL SELECT 'di', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM di) t
    UNION ALL SELECT 'fa', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fa) t
    UNION ALL SELECT 'va', to_json(t) FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM va) t
)
SELECT
    source,
    column_name,
    (place - 1)::INT AS column_no,
    (counts ->> 'n')::BIGINT AS row_count,
    row_count - (counts ->> column_name)::BIGINT AS null_rows
FROM counted, unnest(json_keys(counts)) WITH ORDINALITY AS keys(column_name, place)
WHERE place > 1
