-- The confusion matrix at every distinct postal-code income.
-- uses: model_data
SELECT
    threshold,
    count(*) FILTER (zip_income >= threshold AND target = 1) AS tp,
    count(*) FILTER (zip_income >= threshold AND target = 0) AS fp,
    count(*) FILTER (zip_income < threshold AND target = 1) AS fn,
    count(*) FILTER (zip_income < threshold AND target = 0) AS tn,
    tp / nullif(tp + fn, 0) AS tpr,
    fp / nullif(fp + tn, 0) AS fpr
FROM (SELECT DISTINCT zip_income AS threshold FROM model_data WHERE zip_income IS NOT NULL), model_data
GROUP BY threshold
