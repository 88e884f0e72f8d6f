-- The model table for disability cover on the default snapshot.
-- uses: yearly_offers
SELECT * EXCLUDE (snapshot_date, target_line, has_plan)
FROM yearly_offers
WHERE snapshot_date = DATE '2022-01-01' AND target_line = 'dis_inc' AND has_plan
