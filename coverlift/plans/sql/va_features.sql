-- Variable-annuity features.
-- uses: labelled_policies
SELECT
    agreement_id,
    if(label = 'prop', va_init_pay, NULL) AS va_init_pay,
    CASE
        WHEN label = 'nonprop' THEN NULL
        WHEN coalesce(payment_mode, '') IN ('', 'Unknown') THEN 1
        WHEN payment_mode ILIKE '%NBL%' OR payment_mode ILIKE '%No Bill%' THEN 1
        ELSE 0
    END AS va_single_prem,
    (label = 'prop')::INT AS va_prod_prop,
    (label = 'nonprop')::INT AS va_prod_nonprop
FROM labelled_policies
WHERE line = 'va'
