-- Each policy's anniversary in 2021, and its latest one up to 2022-01-01.
-- uses: parsed_demographics
SELECT DISTINCT
    agreement_id,
    issue_date,
    CASE
        WHEN issue_date > DATE '2022-01-01' THEN DATE '2022-01-01'
        ELSE (issue_date + to_years(2021 - year(issue_date)))::DATE
    END AS snapshot_date,
    CASE
        WHEN issue_date > DATE '2022-01-01' THEN NULL
        WHEN dayofyear(issue_date) = 1 THEN DATE '2022-01-01'
        ELSE snapshot_date
    END AS latest_anniversary
FROM parsed_demographics
WHERE agreement_id IS NOT NULL AND issue_date IS NOT NULL
