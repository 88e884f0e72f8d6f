-- The purchases since 2010, seen from the start of each year from 2018 to 2022.
-- uses: recognised_clients
SELECT
    make_date(year, 1, 1) AS snapshot_date,
    owner_ssn, agreement_id, line, issue_date, term_date,
    issue_date <= snapshot_date AS purchased,
    purchased AND coalesce(term_date > snapshot_date, false) AS in_force,
    NOT purchased AND issue_date <= make_date(year + 1, 1, 1) AS in_outcome
FROM (SELECT *, unnest(range(2018, 2023)) AS year FROM recognised_clients)
WHERE issue_date >= DATE '2010-01-01'
