-- Disability policy features, one row per agreement.
-- uses: kept_policies
WITH policies AS (
    SELECT *, list_has_any(codes, ['CAT', 'COLA', 'OPTION', 'OWN OCC', 'PARTIAL', 'RETIRE']) AS known
    FROM kept_policies
    WHERE line = 'di'
)
SELECT
    agreement_id,
    risk_class AS di_risk,
    di_premium,
    di_ben,
    if(known, 'CAT' IN codes, NULL)::INT AS di_rider_cat,
    if(known, 'COLA' IN codes, NULL)::INT AS di_rider_cola,
    if(known, 'OPTION' IN codes, NULL)::INT AS di_rider_option,
    if(known, 'OWN OCC' IN codes, NULL)::INT AS di_rider_own_occ,
    if(known, 'PARTIAL' IN codes, NULL)::INT AS di_rider_partial,
    if(known, 'RETIRE' IN codes, NULL)::INT AS di_rider_retire,
    if(agreement_id IS NULL, NULL, label = 'max')::INT AS di_prod_max,
    if(agreement_id IS NULL, NULL, label = 'radius')::INT AS di_prod_radius
FROM policies
