-- The null, unreadable and readable values of every date, amount and key column.
-- uses: parsed_demographics, parsed_plans, parsed_riders, parsed_policies, source_columns
WITH readable AS (
    SELECT 'demographics' AS source, count(COLUMNS(*)) FROM parsed_demographics
    UNION ALL BY NAME SELECT 'fp_client' AS source, count(COLUMNS(*)) FROM parsed_plans
    UNION ALL BY NAME SELECT 'riders' AS source, count(COLUMNS(*)) FROM parsed_riders
    UNION ALL BY NAME SELECT line AS source, count(COLUMNS(*)) FROM parsed_policies GROUP BY 1
), counts AS (
    UNPIVOT readable ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE readable_rows
)
SELECT
    source,
    column_name,
    CASE
        WHEN regexp_matches(column_name, '_(date|dt|dob|plan)$') THEN 'date'
        WHEN column_name = 'hldg_key' THEN 'key'
        WHEN regexp_matches(column_name, 'prem|_amount$|_init_pay$|di_ben') THEN 'number'
    END AS kind,
    null_rows,
    row_count - null_rows - coalesce(readable_rows, 0) AS bad_rows,
    coalesce(readable_rows, 0) AS good_rows
FROM source_columns LEFT JOIN counts USING (source, column_name)
WHERE kind IS NOT NULL
