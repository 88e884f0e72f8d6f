-- Every policy row with its product label, risk class and premium.
-- uses: parsed_policies
WITH matched AS (
    SELECT
        *,
        regexp_extract(product_text, '(?s)^(Whole Life Legacy|House Whole Life) (.+)', 2) AS rest,
        regexp_replace(
            product_text,
            '(HAVENTSIT|HAVENTSE|HAVENTSI|HAVENT|HAVENT2|MMCT|CP|TERM|VT|CVT|ET|^)'
                || '(03|5|05|10|15|20|25|30|ART)(EH|H|G|E|REND|$)',
            chr(1) || '\2',
            'g'
        ) AS marked,
        replace(marked, chr(1), '') AS lengths
    FROM parsed_policies
)
SELECT
    * EXCLUDE (rest, marked, lengths),
    CASE line
        WHEN 'perm' THEN CASE
            WHEN rest IN ('10', '12', '15', '20') THEN rest || '_pay'
            WHEN rest <> '' THEN replace(lower(rest), ' ', '_')
        END
        WHEN 'term' THEN CASE
            WHEN marked = lengths THEN NULL
            WHEN lengths IN ('03', '5', '05') THEN '3or5'
            ELSE replace(lower(lengths), ' ', '_')
        END
        WHEN 'ntl' THEN CASE
            WHEN product_text IN ('NONPROP', 'ONPROP') THEN 'vl_nonprop'
            WHEN regexp_matches(product_text, '^(STRAT|SVUL|VL)') THEN 'vl_prop'
            WHEN product_text = 'UL' THEN 'ul'
        END
        WHEN 'di' THEN CASE
            WHEN upper(product_text) LIKE '%RADIUS%' THEN 'radius'
            WHEN upper(product_text) LIKE 'MAX%' THEN 'max'
        END
        WHEN 'fa' THEN CASE
            WHEN upper(product_text) LIKE '%ODYSSEY%' THEN 'odyssey'
            WHEN upper(product_text) LIKE '%INDEX%' THEN 'index'
            WHEN upper(product_text) LIKE '%VOYAGE%' THEN 'voyage'
            WHEN upper(product_text) LIKE '%RETIREEASE%' THEN 'retireease'
            WHEN upper(product_text) LIKE '%SINGLE PREM IMMEDIATE%' THEN 'retireease'
        END
        ELSE CASE WHEN product_text LIKE 'VA NP%' THEN 'nonprop' ELSE 'prop' END
    END AS label,
    CASE
        WHEN risk IN ('UP', 'UPNT') THEN 'UP'
        WHEN risk IN ('SPNT', 'PNS', 'NTP') THEN 'SPNT'
        WHEN risk IN ('NT', 'SNS', 'NA') THEN 'NT'
        WHEN risk = 'SINT' AND line <> 'term' OR risk = 'SNT' AND line <> 'ntl' THEN 'NT'
        WHEN risk = 'SPT' OR risk = 'PT' AND line = 'term' THEN 'SPT'
        WHEN risk IN ('T', 'SS') THEN 'T'
        WHEN risk = 'SIT' AND line <> 'term' OR risk = 'ST' AND line <> 'ntl' THEN 'T'
        WHEN regexp_full_match(occupation_class, '[345][APap]') THEN upper(occupation_class)
        WHEN regexp_full_match(occupation_class, '[1-6][A-Za-z]') THEN occupation_class[1] || 'A'
    END AS risk_class,
    CASE
        WHEN premium <> 0 THEN 'premium'
        WHEN prem_hist IS NOT NULL THEN 'prem_hist'
        WHEN prem_sparc IS NOT NULL AND coalesce(year(issue_date) < 2019, true) THEN 'prem_sparc'
        WHEN prem_siera IS NOT NULL AND coalesce(year(issue_date) > 2018, true) THEN 'prem_siera'
        ELSE 'none'
    END AS source,
    CASE source
        WHEN 'premium' THEN premium
        WHEN 'prem_hist' THEN prem_hist
        WHEN 'prem_sparc' THEN prem_sparc
        WHEN 'prem_siera' THEN prem_siera
    END AS chosen,
    CASE WHEN line = 'perm' OR chosen > 0 THEN chosen ELSE 0 END AS resolved_premium
FROM matched
