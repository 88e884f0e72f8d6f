-- The rows and nulls of every landed column.
-- uses: source_columns
SELECT * REPLACE (
    CASE column_name
        WHEN 'zip' THEN 'owner_zip'
        WHEN 'median_income' THEN 'zip_income'
        ELSE column_name
    END AS column_name
)
FROM source_columns
