-- The distinct riders of each holding.
-- uses: parsed_riders
SELECT DISTINCT hldg_key, prod_cd
FROM parsed_riders
WHERE hldg_key IS NOT NULL AND prod_cd IS NOT NULL
