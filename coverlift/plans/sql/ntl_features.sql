-- Non-traditional life policy features.
-- uses: kept_policies
WITH policies AS (
    SELECT
        *,
        label <> 'vl_nonprop' AS own,
        own AND agreement_id IS NOT NULL
            AND list_has_any(codes, ['DBR', 'VULIII WMC', 'VULIII WSP']) AS known
    FROM kept_policies
    WHERE line = 'ntl'
)
SELECT
    agreement_id,
    if(own, ntl_face_amount, NULL) AS ntl_face_amount,
    if(own, resolved_premium, NULL) AS ntl_premium,
    risk_class AS ntl_risk,
    if(known, 'DBR' IN codes, NULL)::INT AS ntl_rider_dbr,
    if(known, 'VULIII WMC' IN codes, NULL)::INT AS ntl_rider_wmc,
    if(known, 'VULIII WSP' IN codes, NULL)::INT AS ntl_rider_wsp,
    (label = 'vl_nonprop')::INT AS ntl_prod_vl_nonprop,
    (label = 'vl_prop')::INT AS ntl_prod_vl_prop,
    (label = 'ul')::INT AS ntl_prod_ul
FROM policies
