-- The class of every underwriting code on kept life policies.
-- uses: kept_policies
SELECT
    line, risk, risk_class,
    risk IS NOT NULL AND risk_class IS NULL AS is_unknown,
    count(*) AS row_count
FROM kept_policies
WHERE line IN ('perm', 'term', 'ntl')
GROUP BY ALL
