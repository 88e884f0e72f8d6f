-- The agreements with several policy rows.
-- uses: parsed_policies
SELECT
    agreement_id,
    count(*) AS row_count,
    string_agg(DISTINCT line, ',' ORDER BY line) AS line_tables,
    count(DISTINCT hldg_key) AS holdings,
    (
        SELECT count(DISTINCT owner_ssn) FROM demographics
        WHERE agreement_id = policies.agreement_id AND owner_ssn <> ''
    ) AS owners
FROM parsed_policies AS policies
WHERE agreement_id IS NOT NULL
GROUP BY agreement_id
HAVING count(*) > 1
