-- The Kaplan-Meier survival of each line's policies by policy year.
-- uses: purchase_history, product_lines
WITH spells AS (
    SELECT
        line,
        least(term_date, DATE '2023-12-31') - issue_date AS duration,
        count(*) AS policies,
        count(*) FILTER (term_date <= DATE '2023-12-31') AS endings,
        sum(count(*)) OVER (PARTITION BY line ORDER BY duration DESC) AS lasting
    FROM purchase_history SEMI JOIN product_lines USING (line)
    WHERE issue_date <= DATE '2023-12-31' AND term_date >= issue_date
    GROUP BY line, duration
)
SELECT
    line,
    y::INT AS policy_year,
    (sum(policies) FILTER (duration >= 365 * (y - 1)))::BIGINT AS at_risk,
    coalesce(sum(endings) FILTER (duration // 365 = y - 1), 0)::BIGINT AS ended,
    coalesce(product(1 - endings / lasting) FILTER (duration < 365 * y), 1) AS survival
FROM spells, range(1, 17) AS years(y)
GROUP BY line, y
HAVING at_risk > 0
