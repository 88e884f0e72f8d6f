-- The share of each line's holdings that have each rider.
-- uses: parsed_policies, clean_riders
SELECT
    line,
    lower(prod_cd) AS code,
    count(DISTINCT hldg_key) AS holdings,
    holdings / any_value(all_holdings) AS attach_rate
FROM parsed_policies
JOIN clean_riders USING (hldg_key)
JOIN (
    SELECT line, count(DISTINCT hldg_key) AS all_holdings FROM parsed_policies GROUP BY line
) USING (line)
GROUP BY line, code
