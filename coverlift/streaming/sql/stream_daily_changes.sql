-- The changes per day and product line.
-- uses: product_lines
SELECT
    changed_at::DATE AS change_day,
    coalesce(line, 'other') AS line,
    count(*) AS changes,
    count(*) FILTER (op = 'I') AS inserts,
    count(*) FILTER (op = 'U' AND policy_status = 'LP') AS lapses,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_changes
FROM (SELECT DISTINCT * FROM policy_changes)
LEFT JOIN product_lines ON line = replace(lower(major_product), ' ', '_')
GROUP BY ALL
