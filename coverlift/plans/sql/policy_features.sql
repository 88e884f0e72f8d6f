-- The cleaned tables of the five modelled lines as one.
-- uses: perm_features, term_features, ntl_features, fa_features, va_features
SELECT 'perm' AS source, * FROM perm_features
UNION ALL BY NAME SELECT 'term' AS source, * FROM term_features
UNION ALL BY NAME SELECT 'ntl' AS source, * FROM ntl_features
UNION ALL BY NAME SELECT 'fa' AS source, * FROM fa_features
UNION ALL BY NAME SELECT 'va' AS source, * FROM va_features
