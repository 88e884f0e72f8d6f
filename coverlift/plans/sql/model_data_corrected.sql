-- The model table with non-planning owners, latest risk classes and profiles as of the snapshot.
-- uses: yearly_offers, purchase_history
WITH profiles AS (
    SELECT DISTINCT ON (owner_ssn) owner_ssn, zip_income, owner_dob
    FROM recognised_clients
    WHERE issue_date <= DATE '2022-01-01'
    ORDER BY owner_ssn, owner_gender, zip_income, owner_dob
), risks AS (
    SELECT
        owner_ssn,
        any_value(perm_risk ORDER BY issue_date DESC, perm_risk) AS perm_risk,
        any_value(term_risk ORDER BY issue_date DESC, term_risk) AS term_risk,
        any_value(ntl_risk ORDER BY issue_date DESC, ntl_risk) AS ntl_risk
    FROM purchase_history JOIN policy_features USING (agreement_id)
    WHERE in_force
    GROUP BY owner_ssn
)
SELECT yearly_offers.* EXCLUDE (snapshot_date, target_line, has_plan) REPLACE (
    profiles.zip_income AS zip_income,
    round((snapshot_date - owner_dob) / 365)::INT AS age,
    risks.perm_risk AS perm_risk,
    risks.term_risk AS term_risk,
    risks.ntl_risk AS ntl_risk
)
FROM yearly_offers JOIN profiles USING (owner_ssn) LEFT JOIN risks USING (owner_ssn)
WHERE snapshot_date = DATE '2022-01-01' AND target_line = 'dis_inc'
