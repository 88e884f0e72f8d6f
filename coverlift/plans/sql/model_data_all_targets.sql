-- The model table for each of the six lines on the default snapshot.
-- uses: yearly_offers
SELECT * EXCLUDE (snapshot_date, has_plan)
FROM yearly_offers
WHERE snapshot_date = DATE '2022-01-01' AND has_plan
