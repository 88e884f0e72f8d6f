-- Each purchase with the owner's older policy that ends nearest to it, within 91 days.
-- uses: purchase_history, recognised_clients
SELECT
    bought.owner_ssn, bought.agreement_id, bought.line, bought.issue_date,
    ended.agreement_id AS replaced_id,
    ended.line AS replaced_line,
    (ended.term_date - bought.issue_date)::INT AS gap_days
FROM purchase_history AS bought
LEFT JOIN (SELECT * FROM recognised_clients WHERE term_date >= issue_date) AS ended
    ON ended.owner_ssn = bought.owner_ssn
    AND ended.issue_date < bought.issue_date
    AND ended.term_date BETWEEN bought.issue_date - 91 AND bought.issue_date + 91
QUALIFY row_number() OVER (
    PARTITION BY bought.owner_ssn, bought.agreement_id ORDER BY abs(gap_days), gap_days, replaced_id
) = 1
