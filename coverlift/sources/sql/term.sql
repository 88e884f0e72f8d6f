-- Term-life policies.
SELECT * FROM term
