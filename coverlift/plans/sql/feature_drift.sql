-- The population stability index of each continuous feature from 2021 to 2022.
-- uses: numeric_values
WITH compared AS (
    SELECT feature, value, year(snapshot_date) = 2021 AS is_base
    FROM numeric_values
    WHERE is_continuous AND year(snapshot_date) >= 2021
), sorted AS (
    SELECT feature, coalesce(list(value ORDER BY value) FILTER (is_base AND value IS NOT NULL), []) AS v
    FROM compared
    GROUP BY feature
), cuts AS (
    SELECT feature, list_distinct([v[(len(v) * k + 9) // 10] FOR k IN range(1, 10)]) AS points
    FROM sorted
), shares AS (
    SELECT
        feature,
        sum(is_base::INT) / nullif(sum(sum(is_base::INT)) OVER (PARTITION BY feature), 0) AS b,
        sum(1 - is_base::INT) / nullif(sum(sum(1 - is_base::INT)) OVER (PARTITION BY feature), 0) AS c
    FROM compared JOIN cuts USING (feature)
    GROUP BY feature, value IS NULL, len([point FOR point IN points IF point < value])
)
SELECT feature, count(*)::INT AS bins, sum((c - b) * ln(c / b)) AS psi
FROM (SELECT feature, if(b < 1e-4, 1e-4, b) AS b, if(c < 1e-4, 1e-4, c) AS c FROM shares)
GROUP BY feature
