-- The label of every product text, and whether the features have a column for it.
-- uses: labelled_policies
SELECT
    line,
    product_text,
    label,
    label IS NOT NULL AND CASE line
        WHEN 'perm' THEN label IN ('65', 'hecv', '20_pay', '15_pay', '12_pay', '10_pay', '100')
        WHEN 'term' THEN label IN ('art', '10', '15', '20', '25', '30', '3or5')
        ELSE true
    END AS has_column,
    count(*) AS row_count
FROM labelled_policies
GROUP BY ALL
