-- The class of every occupation code on kept disability policies.
-- uses: kept_policies
SELECT
    occupation_class,
    risk_class AS di_risk,
    coalesce(occupation_class, '') NOT IN ('', 'NA') AND risk_class IS NULL AS is_malformed,
    count(*) AS row_count
FROM kept_policies
WHERE line = 'di'
GROUP BY ALL
