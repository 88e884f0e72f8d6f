-- Term-life policy features.
-- uses: kept_policies
SELECT
    agreement_id,
    term_face_amount,
    resolved_premium AS term_premium,
    risk_class AS term_risk,
    len([c FOR c IN codes IF lower(c) = 'wp'])::INT AS term_rider_wp,
    coalesce(prod_typ_nme ILIKE '%ECP', false)::INT AS term_prod_ecp,
    (sum(one * (label = 'art')::INT) OVER agreement)::INT AS term_prod_art,
    (sum(one * (label = '10')::INT) OVER agreement)::INT AS term_prod_10,
    (sum(one * (label = '15')::INT) OVER agreement)::INT AS term_prod_15,
    (sum(one * (label = '20')::INT) OVER agreement)::INT AS term_prod_20,
    (sum(one * (label = '25')::INT) OVER agreement)::INT AS term_prod_25,
    (sum(one * (label = '30')::INT) OVER agreement)::INT AS term_prod_30,
    (sum(one * (label = '3or5')::INT) OVER agreement)::INT AS term_prod_3or5
FROM (SELECT *, if(agreement_id IS NULL, NULL, 1) AS one FROM kept_policies WHERE line = 'term')
WINDOW agreement AS (PARTITION BY agreement_id)
