-- The eligible owners and their labels, each on the anniversary of their first purchase.
-- uses: purchase_history, anniversary_snapshot
WITH dates AS (
    SELECT owner_ssn, arg_min(snapshot_date, issue_date) AS snapshot_date
    FROM purchase_history JOIN anniversary_snapshot USING (agreement_id, issue_date)
    GROUP BY owner_ssn
), placed AS (
    SELECT
        owner_ssn, snapshot_date, line,
        issue_date <= snapshot_date AND term_date > snapshot_date AS held,
        issue_date BETWEEN snapshot_date - INTERVAL 6 YEARS AND snapshot_date AS recent,
        issue_date > snapshot_date AND issue_date <= snapshot_date + INTERVAL 1 YEAR AS follows
    FROM purchase_history JOIN dates USING (owner_ssn)
)
SELECT
    owner_ssn,
    snapshot_date,
    count(*) FILTER (held) AS policies_in_force,
    (count(*) FILTER (follows AND line = 'dis_inc') > 0)::INT AS target
FROM placed
GROUP BY owner_ssn, snapshot_date
HAVING policies_in_force > 0 AND bool_or(recent) AND count(*) FILTER (held AND line = 'dis_inc') = 0
