-- Whole-life policies.
SELECT * FROM perm
