-- Eligibility in hindsight against eligibility by the purchases recorded up to the snapshot.
-- uses: eligible_cohort
WITH late AS (
    SELECT agreement_id, owner_ssn
    FROM parsed_demographics
    GROUP BY ALL
    HAVING min(begin_dt) > DATE '2022-01-01'
), on_record AS (
    SELECT owner_ssn
    FROM purchase_history ANTI JOIN late USING (agreement_id, owner_ssn)
    GROUP BY owner_ssn
    HAVING bool_or(in_force)
        AND bool_or(purchased AND issue_date >= DATE '2016-01-01')
        AND count(*) FILTER (in_force AND line = 'dis_inc') = 0
)
SELECT
    owner_ssn IN (SELECT owner_ssn FROM eligible_cohort) AS eligible_in_hindsight,
    owner_ssn IN (SELECT owner_ssn FROM on_record) AS eligible_on_record,
    count(DISTINCT owner_ssn) AS owners,
    count(DISTINCT owner_ssn) FILTER (in_outcome AND line = 'dis_inc') AS buyers
FROM purchase_history
GROUP BY 1, 2
