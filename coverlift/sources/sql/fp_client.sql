-- Financial-planning customers.
SELECT * FROM fp_client
