-- Non-traditional life policies.
SELECT * FROM ntl
