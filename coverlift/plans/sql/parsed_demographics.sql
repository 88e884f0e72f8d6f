-- Demographics with its dates read from text.
SELECT
    * EXCLUDE (issue_date, term_date, begin_dt, owner_dob, insured_dob),
    try_cast(regexp_extract(COLUMNS('_(date|dt|dob)$'), '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE)
FROM demographics
