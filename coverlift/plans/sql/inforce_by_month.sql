-- The policies and owners in force per line and month.
-- uses: purchase_history, product_lines
WITH months AS (
    SELECT line, (DATE '2010-01-01' + to_months(unnest(range(168))))::DATE AS month_start
    FROM product_lines
)
SELECT
    months.line,
    month_start,
    count(DISTINCT agreement_id) AS policies,
    count(DISTINCT owner_ssn) AS owners
FROM months LEFT JOIN purchase_history AS bought
    ON bought.line = months.line AND issue_date <= month_start AND month_start < term_date
GROUP BY ALL
