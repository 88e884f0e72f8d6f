-- Once the stream is exhausted, the maintained table equals a batch cleaning.
-- uses: clean_clients
SELECT * FROM clean_clients
