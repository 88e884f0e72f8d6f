-- The model table for disability cover on five yearly snapshots.
-- uses: yearly_offers
SELECT * EXCLUDE (target_line, has_plan)
FROM yearly_offers
WHERE target_line = 'dis_inc' AND has_plan
