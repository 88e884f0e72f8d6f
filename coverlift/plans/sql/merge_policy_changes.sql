-- The client table after the last change of each agreement and owner.
-- uses: clean_clients
WITH parsed AS (
    SELECT
        * EXCLUDE (issue_date, term_date, begin_dt, owner_dob, insured_dob),
        try_cast(regexp_extract(COLUMNS('_(date|dob)$'), '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE)
    FROM policy_changes
), cleaned AS (
    SELECT
        agreement_id,
        nullif(major_product, '') AS major_product,
        nullif(policy_status, '') AS policy_status,
        nullif(status_rsn, '') AS status_rsn,
        CASE WHEN policy_status = 'IF' THEN DATE '2222-01-01' ELSE term_date END AS term_date,
        issue_date,
        owner_id,
        owner_dob,
        nullif(owner_gender, '') AS owner_gender,
        nullif(owner_ssn, '') AS owner_ssn,
        nullif(owner_zip, '') AS owner_zip,
        coalesce(owner_id = insured_id, false)::INT AS self_insured,
        coalesce(round((insured_dob - owner_dob) / 365.25::DOUBLE, 1) + 0, 0) AS age_diff,
        change_id AS last_change_id,
        changed_at,
        op
    FROM parsed
), every_version AS (
    SELECT * FROM clean_clients
    UNION ALL BY NAME
    SELECT cleaned.*, median_income AS zip_income
    FROM cleaned LEFT JOIN zipincome ON owner_zip = printf('%05d', zip)
)
SELECT * EXCLUDE (changed_at, op)
FROM every_version
QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
    PARTITION BY agreement_id, owner_ssn ORDER BY changed_at DESC NULLS LAST, last_change_id DESC
)
