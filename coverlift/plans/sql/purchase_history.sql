-- The purchases since 2010, seen from the default snapshot.
-- uses: yearly_history
SELECT * EXCLUDE (snapshot_date) FROM yearly_history WHERE snapshot_date = DATE '2022-01-01'
