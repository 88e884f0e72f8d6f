-- The purchase rate and weight of evidence of every category.
-- uses: model_data
SELECT
    feature,
    coalesce(value, 'none') AS category,
    count(*) AS owners,
    sum(target)::BIGINT AS buyers,
    buyers / owners AS buyer_rate,
    ln(
        ((buyers + 0.5) / (SELECT sum(target) + 0.5 FROM model_data))
        / ((owners - buyers + 0.5) / (SELECT sum(1 - target) + 0.5 FROM model_data))
    ) AS weight_of_evidence
FROM (SELECT target, COLUMNS('_(risk|prod)$') FROM model_data)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
GROUP BY feature, category
