-- The label of every term product code.
-- uses: labelled_policies
SELECT product_text AS prod_typ_cde, label, count(*) AS row_count
FROM labelled_policies
WHERE line = 'term'
GROUP BY ALL
