-- Each pair of person number and owner key, with the best owner key that shared numbers lead to.
WITH RECURSIVE
pairs AS (
    SELECT DISTINCT owner_id, nullif(owner_ssn, '') AS owner_ssn
    FROM demographics WHERE owner_id IS NOT NULL OR owner_ssn != ''
),
ties AS (SELECT * FROM pairs WHERE owner_id IS NOT NULL AND owner_ssn IS NOT NULL),
neighbours AS (SELECT DISTINCT a.owner_ssn AS one, b.owner_ssn AS other FROM ties a JOIN ties b USING (owner_id)),
reach(owner_ssn, reached) AS (
    SELECT owner_ssn, owner_ssn FROM pairs WHERE owner_ssn IS NOT NULL
    UNION
    SELECT owner_ssn, other FROM reach JOIN neighbours ON one = reached
),
merits AS (
    SELECT owner_ssn AS reached, count(DISTINCT agreement_id) AS agreements, count(hashed_gov_id) > 0 AS planned
    FROM demographics LEFT JOIN (SELECT DISTINCT hashed_gov_id FROM fp_client) ON hashed_gov_id = owner_ssn
    GROUP BY owner_ssn
),
masters AS (
    SELECT owner_ssn AS known_as, reached AS master_ssn FROM reach JOIN merits USING (reached)
    QUALIFY row_number() OVER (PARTITION BY owner_ssn ORDER BY agreements DESC, planned DESC, reached) = 1
)
SELECT owner_id, owner_ssn, master_ssn,
    CASE WHEN master_ssn IS NULL THEN 'unresolved' WHEN owner_ssn IS NULL THEN 'filled'
         WHEN owner_ssn = master_ssn THEN 'kept' ELSE 'replaced' END AS action
FROM pairs
LEFT JOIN (SELECT owner_id, min(owner_ssn) AS some_key FROM ties GROUP BY owner_id) USING (owner_id)
LEFT JOIN masters ON known_as = coalesce(owner_ssn, some_key)
