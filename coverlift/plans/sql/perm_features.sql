-- Whole-life policy features.
-- uses: kept_policies
SELECT
    agreement_id,
    perm_face_amount,
    resolved_premium AS perm_premium,
    risk_class AS perm_risk,
    len([c FOR c IN codes IF lower(c) = 'wp'])::INT AS perm_rider_wp,
    len([c FOR c IN codes IF lower(c) = 'gir'])::INT AS perm_rider_gir,
    len([c FOR c IN codes IF lower(c) = 'rtr1'])::INT AS perm_rider_rtr1,
    len([c FOR c IN codes IF lower(c) = 'alir'])::INT AS perm_rider_alir,
    len([c FOR c IN codes IF lower(c) = 'ltcr'])::INT AS perm_rider_ltcr,
    len([c FOR c IN codes IF lower(c) = 'lisr'])::INT AS perm_rider_lisr,
    (sum(one * (label = '65')::INT) OVER agreement)::INT AS perm_prod_65,
    (sum(one * (label = 'hecv')::INT) OVER agreement)::INT AS perm_prod_hecv,
    (sum(one * (label = '20_pay')::INT) OVER agreement)::INT AS perm_prod_20_pay,
    (sum(one * (label = '15_pay')::INT) OVER agreement)::INT AS perm_prod_15_pay,
    (sum(one * (label = '12_pay')::INT) OVER agreement)::INT AS perm_prod_12_pay,
    (sum(one * (label = '10_pay')::INT) OVER agreement)::INT AS perm_prod_10_pay,
    (sum(one * (label = '100')::INT) OVER agreement)::INT AS perm_prod_100
FROM (SELECT *, if(agreement_id IS NULL, NULL, 1) AS one FROM kept_policies WHERE line = 'perm')
WINDOW agreement AS (PARTITION BY agreement_id)
