-- Financial-planning customers with the date read from text.
SELECT
    hashed_gov_id,
    try_cast(regexp_extract(first_plan, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) AS first_plan
FROM fp_client
