-- The ROC AUC of each numeric feature, from the buyers' sum of mean ranks.
-- uses: numeric_values
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM numeric_values
    WHERE snapshot_date = DATE '2022-01-01'
)
SELECT
    feature,
    count(value) FILTER (target = 1) AS buyers,
    count(value) FILTER (target = 0) AS non_buyers,
    (sum(mean_rank) FILTER (target = 1 AND value IS NOT NULL) - buyers * (buyers + 1) / 2)
        / nullif(buyers * non_buyers, 0) AS auc
FROM ranked
GROUP BY feature
