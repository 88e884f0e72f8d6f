-- The box of ages per label.
-- uses: feature_box_stats
SELECT target, if(target = 1, 'Owns DI', 'Doesn''t Own DI') AS label, * EXCLUDE (feature, target)
FROM feature_box_stats
WHERE feature = 'age'
