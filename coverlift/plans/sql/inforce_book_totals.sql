-- Life cover in force by line, risk class and size, with every subtotal.
-- uses: purchase_history, policy_features
WITH book AS (
    SELECT
        source,
        coalesce(perm_risk, term_risk, ntl_risk, 'none') AS class,
        coalesce(perm_face_amount, term_face_amount, ntl_face_amount) AS face,
        coalesce(perm_premium, term_premium, ntl_premium) AS paid,
        CASE
            WHEN face >= 1e6 THEN 'large'
            WHEN face >= 1e5 THEN 'medium'
            WHEN face IS NOT NULL THEN 'small'
            ELSE 'unknown'
        END AS band
    FROM policy_features
    WHERE source IN ('perm', 'term', 'ntl')
        AND agreement_id IN (SELECT agreement_id FROM purchase_history WHERE in_force)
)
SELECT
    coalesce(source, 'all') AS line,
    coalesce(class, 'all') AS risk,
    coalesce(band, 'all') AS face_band,
    count(*) AS policies,
    coalesce(sum(face), 0) AS face_amount,
    coalesce(sum(paid), 0) AS premium
FROM book
GROUP BY CUBE (source, class, band)
HAVING count(*) > 0
