-- Once the stream is exhausted, the appended rows equal a batch cleaning.
-- uses: clean_riders
SELECT * FROM clean_riders
