-- The product texts that get no label.
-- uses: labelled_policies
SELECT line, product_text, count(*) AS row_count, count(DISTINCT agreement_id) AS agreements
FROM labelled_policies
WHERE label IS NULL
GROUP BY ALL
