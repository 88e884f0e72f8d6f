-- Disability income policies.
SELECT * FROM di
