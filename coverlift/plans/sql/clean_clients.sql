-- The preferred cleaned row of each agreement and owner, with postal-code income.
-- uses: parsed_demographics
WITH cleaned AS (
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
        coalesce(round((insured_dob - owner_dob) / 365.25::DOUBLE, 1) + 0, 0) AS age_diff
    FROM parsed_demographics
)
SELECT cleaned.*, median_income AS zip_income
FROM cleaned LEFT JOIN zipincome ON owner_zip = printf('%05d', zip)
QUALIFY 1 = row_number() OVER (
    PARTITION BY agreement_id, owner_ssn
    ORDER BY self_insured DESC, major_product, policy_status, status_rsn, term_date, issue_date,
        owner_id, owner_dob, owner_gender, owner_zip, age_diff
)
