-- The owners whose rows disagree.
-- uses: parsed_demographics
SELECT
    owner_ssn,
    count(DISTINCT owner_dob) AS birth_dates,
    count(DISTINCT nullif(owner_gender, '')) AS genders,
    count(DISTINCT nullif(owner_zip, '')) AS zips,
    (max(owner_dob) - min(owner_dob))::INT AS birth_spread_days
FROM parsed_demographics
WHERE owner_ssn <> ''
GROUP BY owner_ssn
HAVING birth_dates > 1 OR genders > 1 OR zips > 1
