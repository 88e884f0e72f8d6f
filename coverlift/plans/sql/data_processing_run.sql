-- The rows and distinct keys of the eight saved datasets.
-- uses: model_data, di_features
WITH saved AS (
    SELECT 'client' AS dataset, agreement_id::VARCHAR AS key FROM clean_clients
    UNION ALL SELECT source || 'data', agreement_id::VARCHAR FROM policy_features
    UNION ALL SELECT 'didata', agreement_id::VARCHAR FROM di_features
    UNION ALL SELECT 'model_data', owner_ssn FROM model_data
)
SELECT
    named.dataset,
    if(named.dataset = 'model_data', 'features', 'primary') AS layer,
    count(saved.dataset) AS row_count,
    count(DISTINCT key) AS key_count
FROM unnest(
    ['client', 'permdata', 'termdata', 'ntldata', 'didata', 'fadata', 'vadata', 'model_data']
) AS named(dataset)
LEFT JOIN saved ON saved.dataset = named.dataset
GROUP BY ALL
