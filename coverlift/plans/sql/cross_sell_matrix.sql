-- For each line held, the owners who lack and then buy each other line.
-- uses: purchase_history, product_lines
WITH owners AS (
    SELECT
        owner_ssn,
        list(line) FILTER (in_force AND line IS NOT NULL) AS holds,
        list(line) FILTER (in_outcome) AS buys
    FROM purchase_history
    GROUP BY owner_ssn
)
SELECT
    held.line AS held_line,
    offered.line AS offered_line,
    count(owner_ssn) AS owners,
    count(*) FILTER (list_contains(buys, offered.line)) AS buyers,
    buyers / nullif(count(owner_ssn), 0) AS buyer_rate
FROM product_lines AS held
JOIN product_lines AS offered ON held.line <> offered.line
LEFT JOIN owners ON list_contains(holds, held.line) AND NOT list_contains(holds, offered.line)
GROUP BY held.line, offered.line
