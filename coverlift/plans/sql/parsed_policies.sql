-- Every policy row with its key, date and amounts read from text.
-- uses: raw_policies
SELECT
    line, agreement_id, product_text, prod_typ_nme, risk, occupation_class, payment_mode,
    try_cast(regexp_extract(hldg_key, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS hldg_key,
    try_cast(regexp_extract(issue_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) AS issue_date,
    list_filter(
        [try_cast(regexp_extract(
            COLUMNS('prem|_amount$|_init_pay$|di_ben'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$',
            1
        ) AS DOUBLE)],
        lambda amount: isfinite(amount)
    )[1]
FROM raw_policies
