-- Spearman's correlation of every two continuous features, over the owners who have both.
-- uses: numeric_values
WITH continuous AS (
    SELECT * FROM numeric_values WHERE snapshot_date = DATE '2022-01-01' AND is_continuous
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM continuous AS a JOIN continuous AS b ON a.owner_ssn = b.owner_ssn AND a.feature < b.feature
), ranked AS (
    SELECT
        feature_a,
        feature_b,
        rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS rank_x,
        rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS rank_y
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW pair AS (PARTITION BY feature_a, feature_b)
)
SELECT
    feature_a,
    feature_b,
    count(rank_x) AS owners,
    nullif(corr(rank_x, rank_y), 'NaN') AS correlation
FROM (SELECT DISTINCT feature_a, feature_b FROM pairs) LEFT JOIN ranked USING (feature_a, feature_b)
GROUP BY ALL
