-- The frequent sets of riders, by listing every subset of every basket.
-- uses: clean_riders
WITH RECURSIVE items AS (
    SELECT DISTINCT hldg_key, lower(prod_cd) AS code FROM clean_riders WHERE prod_cd <> ''
), subsets AS (
    SELECT hldg_key, code AS bundle, code AS last_code, 1 AS rider_count FROM items
    UNION ALL
    SELECT hldg_key, bundle || '|' || code, code, rider_count + 1
    FROM subsets JOIN items USING (hldg_key)
    WHERE code > last_code
), baskets AS (
    SELECT count(DISTINCT hldg_key) AS n FROM items
)
SELECT bundle, rider_count, count(*) AS holdings, count(*) / n AS support
FROM subsets, baskets
WHERE rider_count >= 2
GROUP BY bundle, rider_count, n
HAVING count(*) >= 2 AND count(*) * 1000 >= n
