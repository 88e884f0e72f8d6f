-- The eligible owners known to financial planning.
-- uses: eligible_cohort, parsed_plans
SELECT
    owner_ssn,
    min(first_plan) AS first_plan,
    coalesce(min(first_plan) < DATE '2022-01-01', false)::INT AS fp_client
FROM eligible_cohort JOIN parsed_plans ON owner_ssn = hashed_gov_id
GROUP BY owner_ssn
