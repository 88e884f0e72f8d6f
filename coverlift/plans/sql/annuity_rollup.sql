-- The annuities in force of each eligible owner who has any.
-- uses: yearly_holdings, eligible_cohort
SELECT owner_ssn, COLUMNS('^(fa|va)_')
FROM yearly_holdings SEMI JOIN eligible_cohort USING (owner_ssn)
WHERE snapshot_date = DATE '2022-01-01' AND coalesce(fa_init_pay, va_init_pay) IS NOT NULL
