-- The chosen profile of each eligible owner.
-- uses: eligible_cohort
SELECT DISTINCT ON (owner_ssn)
    owner_ssn, owner_gender, zip_income, round((DATE '2022-01-01' - owner_dob) / 365)::INT AS age
FROM recognised_clients SEMI JOIN eligible_cohort USING (owner_ssn)
ORDER BY owner_ssn, owner_gender, zip_income, owner_dob
