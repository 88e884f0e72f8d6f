-- The age and label of every modelled owner.
-- uses: model_data
SELECT age, target FROM model_data
