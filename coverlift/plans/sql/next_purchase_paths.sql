-- Which line follows which among an owner's purchases.
-- uses: purchase_history, product_lines
WITH steps AS (
    SELECT
        owner_ssn,
        lag(line) OVER owner AS from_line,
        line AS to_line,
        issue_date - lag(issue_date) OVER owner AS gap
    FROM purchase_history SEMI JOIN product_lines USING (line)
    WINDOW owner AS (PARTITION BY owner_ssn ORDER BY issue_date, agreement_id)
)
SELECT
    from_line,
    to_line,
    count(*) AS transitions,
    count(DISTINCT owner_ssn) AS owners,
    median(gap::DOUBLE) AS median_gap_days
FROM steps
WHERE from_line IS NOT NULL
GROUP BY ALL
