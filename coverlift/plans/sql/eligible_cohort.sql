-- The active, recently buying owners without disability cover in force.
-- uses: purchase_history
SELECT
    owner_ssn,
    count(*) FILTER (in_force) AS policies_in_force,
    max(issue_date) FILTER (purchased) AS last_issue_date
FROM purchase_history
GROUP BY owner_ssn
HAVING policies_in_force > 0
    AND last_issue_date >= DATE '2016-01-01'
    AND count(*) FILTER (in_force AND line = 'dis_inc') = 0
