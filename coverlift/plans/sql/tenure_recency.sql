-- The years since each eligible owner's first and latest purchase.
-- uses: eligible_cohort
SELECT
    owner_ssn,
    max(round((DATE '2022-01-01' - issue_date) / 365, 1)) AS client_years,
    min(round((DATE '2022-01-01' - issue_date) / 365, 1)) AS recent_purchase
FROM purchase_history SEMI JOIN eligible_cohort USING (owner_ssn)
WHERE purchased
GROUP BY owner_ssn
