-- The client rows with an owner and an agreement that some line keeps.
-- uses: clean_clients, kept_policies
SELECT *, replace(lower(major_product), ' ', '_') AS line
FROM clean_clients
WHERE owner_ssn IS NOT NULL AND agreement_id IN (SELECT agreement_id FROM kept_policies)
