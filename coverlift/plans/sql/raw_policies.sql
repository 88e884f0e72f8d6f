-- The six product tables as one, unchanged.
SELECT 'perm' AS line, *, prod_typ_nme AS product_text FROM perm
UNION ALL BY NAME SELECT 'term' AS line, *, prod_typ_cde AS product_text FROM term
UNION ALL BY NAME SELECT 'ntl' AS line, *, minor_prod_cde AS product_text FROM ntl
UNION ALL BY NAME SELECT 'di' AS line, *, prod_typ_nme AS product_text FROM di
UNION ALL BY NAME SELECT 'fa' AS line, *, prod_typ_nme AS product_text FROM fa
UNION ALL BY NAME SELECT 'va' AS line, *, prod_typ_cde AS product_text FROM va
