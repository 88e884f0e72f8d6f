-- Every owner's policies in force on each yearly snapshot, rolled up per line.
-- uses: yearly_history, policy_features
SELECT
    snapshot_date,
    owner_ssn,
    max(term_rider_wp) AS term_rider_wp,
    max(term_prod_ecp) AS term_prod_ecp,
    sum(coalesce(term_face_amount, 0)) FILTER (source = 'term') AS term_face_amount,
    sum(coalesce(term_premium, 0)) FILTER (source = 'term') AS term_premium,
    min(term_risk) AS term_risk,
    CASE
        WHEN max(term_prod_art) >= 1 THEN 'art'
        WHEN max(term_prod_10) >= 1 THEN '10'
        WHEN max(term_prod_15) >= 1 THEN '15'
        WHEN max(term_prod_20) >= 1 THEN '20'
        WHEN max(term_prod_25) >= 1 THEN '25'
        WHEN max(term_prod_30) >= 1 THEN '30'
        WHEN max(term_prod_3or5) >= 1 THEN '3or5'
    END AS term_prod,
    max(perm_rider_wp) AS perm_rider_wp,
    max(perm_rider_gir) AS perm_rider_gir,
    max(perm_rider_rtr1) AS perm_rider_rtr1,
    max(perm_rider_alir) AS perm_rider_alir,
    max(perm_rider_ltcr) AS perm_rider_ltcr,
    max(perm_rider_lisr) AS perm_rider_lisr,
    sum(coalesce(perm_face_amount, 0)) FILTER (source = 'perm') AS perm_face_amount,
    sum(coalesce(perm_premium, 0)) FILTER (source = 'perm') AS perm_premium,
    min(perm_risk) AS perm_risk,
    CASE
        WHEN max(perm_prod_65) >= 1 THEN '65'
        WHEN max(perm_prod_hecv) >= 1 THEN 'hecv'
        WHEN max(perm_prod_20_pay) >= 1 THEN '20_pay'
        WHEN max(perm_prod_15_pay) >= 1 THEN '15_pay'
        WHEN max(perm_prod_12_pay) >= 1 THEN '12_pay'
        WHEN max(perm_prod_10_pay) >= 1 THEN '10_pay'
        WHEN max(perm_prod_100) >= 1 THEN '100'
    END AS perm_prod,
    max(ntl_rider_dbr) AS ntl_rider_dbr,
    max(ntl_rider_wmc) AS ntl_rider_wmc,
    max(ntl_rider_wsp) AS ntl_rider_wsp,
    sum(coalesce(ntl_face_amount, 0)) FILTER (source = 'ntl') AS ntl_face_amount,
    sum(coalesce(ntl_premium, 0)) FILTER (source = 'ntl') AS ntl_premium,
    min(ntl_risk) AS ntl_risk,
    CASE
        WHEN max(ntl_prod_vl_nonprop) >= 1 THEN 'vl_nonprop'
        WHEN max(ntl_prod_ul) >= 1 THEN 'ul'
        WHEN max(ntl_prod_vl_prop) >= 1 THEN 'vl_prop'
    END AS ntl_prod,
    sum(coalesce(fa_init_pay, 0)) FILTER (source = 'fa') AS fa_init_pay,
    CASE
        WHEN max(fa_prod_index) >= 1 THEN 'index'
        WHEN max(fa_prod_odyssey) >= 1 THEN 'odyssey'
        WHEN max(fa_prod_retireease) >= 1 THEN 'retireease'
        WHEN max(fa_prod_voyage) >= 1 THEN 'voyage'
    END AS fa_prod,
    sum(coalesce(va_init_pay, 0)) FILTER (source = 'va') AS va_init_pay,
    max(va_single_prem) AS va_single_prem,
    CASE
        WHEN max(va_prod_nonprop) >= 1 THEN 'nonprop'
        WHEN max(va_prod_prop) >= 1 THEN 'prop'
    END AS va_prod
FROM yearly_history JOIN policy_features USING (agreement_id)
WHERE in_force
GROUP BY snapshot_date, owner_ssn
