-- The long-term-care rider codes on kept whole-life policies.
-- uses: kept_policies
SELECT lower(prod_cd) AS code, count(DISTINCT hldg_key) AS holdings, count(*) OVER () = 1 AS passed
FROM clean_riders
WHERE lower(prod_cd) LIKE 'ltc%'
    AND hldg_key IN (SELECT hldg_key FROM kept_policies WHERE line = 'perm')
GROUP BY lower(prod_cd)
