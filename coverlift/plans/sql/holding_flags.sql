-- The lines that each eligible owner holds on the snapshot date.
-- uses: eligible_cohort
SELECT
    owner_ssn,
    (count(*) FILTER (in_force AND line = 'perm') > 0)::INT AS perm_pur,
    (count(*) FILTER (in_force AND line = 'term') > 0)::INT AS term_pur,
    (count(*) FILTER (in_force AND line = 'ntl') > 0)::INT AS ntl_pur,
    (count(*) FILTER (in_force AND line = 'dis_inc') > 0)::INT AS dis_inc_pur,
    (count(*) FILTER (in_force AND line = 'fa') > 0)::INT AS fa_pur,
    (count(*) FILTER (in_force AND line = 'va') > 0)::INT AS va_pur
FROM purchase_history SEMI JOIN eligible_cohort USING (owner_ssn)
GROUP BY owner_ssn
