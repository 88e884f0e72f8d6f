-- The life cover in force of each eligible owner who has any.
-- uses: yearly_holdings, eligible_cohort
SELECT owner_ssn, COLUMNS('^(term|perm|ntl)_')
FROM yearly_holdings SEMI JOIN eligible_cohort USING (owner_ssn)
WHERE snapshot_date = DATE '2022-01-01'
    AND coalesce(term_face_amount, perm_face_amount, ntl_face_amount) IS NOT NULL
