-- The accepted and quarantined life policies per line.
-- uses: labelled_policies
SELECT
    line,
    CASE
        WHEN label IS NULL THEN 'unmapped_product'
        WHEN risk IS NOT NULL AND risk_class IS NULL THEN 'unknown_risk'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count,
    coalesce(sum(resolved_premium), 0) AS premium_total
FROM labelled_policies
WHERE line IN ('perm', 'term', 'ntl')
GROUP BY ALL
