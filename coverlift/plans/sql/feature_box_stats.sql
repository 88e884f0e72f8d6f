-- The box of every continuous feature per label, in decimal arithmetic.
-- uses: numeric_values
WITH sorted AS (
    SELECT feature, target, count(*) AS n, list(value::DECIMAL(24, 2) ORDER BY value) AS v
    FROM numeric_values
    WHERE snapshot_date = DATE '2022-01-01' AND is_continuous AND value IS NOT NULL
    GROUP BY ALL
), boxes AS (
    SELECT *, [
        v[floor(r)::BIGINT] + (v[ceil(r)::BIGINT] - v[floor(r)::BIGINT]) * (r % 1)::DECIMAL(3, 2)
        FOR r IN [least(greatest(n * p + 0.5, 1), n) FOR p IN [0.25, 0.5, 0.75]]
    ] AS q
    FROM sorted
), fenced AS (
    SELECT *, [
        x FOR x IN v IF x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])
    ] AS inside
    FROM boxes
)
SELECT
    feature,
    target,
    n AS owners,
    q[1]::DOUBLE AS q1,
    q[2]::DOUBLE AS median,
    q[3]::DOUBLE AS q3,
    inside[1]::DOUBLE AS lower_whisker,
    inside[-1]::DOUBLE AS upper_whisker,
    n - len(inside) AS outliers
FROM fenced
