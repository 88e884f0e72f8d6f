-- The lines that each eligible owner bought in the year after the snapshot.
-- uses: eligible_cohort
SELECT
    owner_ssn,
    (count(*) FILTER (in_outcome AND line = 'perm') > 0)::INT AS perm,
    (count(*) FILTER (in_outcome AND line = 'term') > 0)::INT AS term,
    (count(*) FILTER (in_outcome AND line = 'ntl') > 0)::INT AS ntl,
    (count(*) FILTER (in_outcome AND line = 'dis_inc') > 0)::INT AS dis_inc,
    (count(*) FILTER (in_outcome AND line = 'fa') > 0)::INT AS fa,
    (count(*) FILTER (in_outcome AND line = 'va') > 0)::INT AS va
FROM purchase_history SEMI JOIN eligible_cohort USING (owner_ssn)
GROUP BY owner_ssn
