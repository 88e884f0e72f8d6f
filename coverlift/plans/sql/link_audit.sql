-- The matched and dangling keys of the four links.
-- uses: parsed_policies, parsed_riders
WITH left_keys AS (
    SELECT 'agreement' AS link, agreement_id::VARCHAR AS key FROM demographics
    UNION SELECT 'holding', hldg_key::VARCHAR FROM parsed_policies
    UNION SELECT 'planning', owner_ssn FROM demographics
    UNION SELECT 'zip', owner_zip FROM demographics
), right_keys AS (
    SELECT 'agreement' AS link, agreement_id::VARCHAR AS key FROM parsed_policies
    UNION SELECT 'holding', hldg_key::VARCHAR FROM parsed_riders
    UNION SELECT 'planning', hashed_gov_id FROM fp_client
    UNION SELECT 'zip', printf('%05d', zip) FROM zipincome
), paired AS (
    SELECT link, left_keys.key AS on_left, right_keys.key AS on_right
    FROM left_keys FULL JOIN right_keys USING (link, key)
    WHERE key <> ''
)
SELECT
    link,
    count(on_left || on_right) AS matched,
    count(on_left) - matched AS left_only,
    count(on_right) - matched AS right_only
FROM unnest(['agreement', 'holding', 'planning', 'zip']) AS named(link) LEFT JOIN paired USING (link)
GROUP BY link
