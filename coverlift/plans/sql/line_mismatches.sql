-- The agreements booked under a line whose table does not hold them.
-- uses: raw_policies, product_lines
WITH bookings AS (
    SELECT agreement_id, coalesce(line, 'other') AS booked_line
    FROM demographics LEFT JOIN product_lines ON line = replace(lower(major_product), ' ', '_')
    EXCEPT
    SELECT agreement_id, if(line = 'di', 'dis_inc', line) FROM raw_policies
)
SELECT booked_line, line AS found_in, count(DISTINCT agreement_id) AS agreements
FROM bookings JOIN raw_policies USING (agreement_id)
GROUP BY ALL
