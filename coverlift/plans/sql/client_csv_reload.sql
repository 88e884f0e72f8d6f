-- A trip through CSV changes nothing.
-- uses: clean_clients
SELECT * FROM clean_clients
