-- Fixed-annuity features.
-- uses: kept_policies
SELECT
    agreement_id,
    fa_init_pay,
    (sum(one * (label = 'index')::INT) OVER agreement)::INT AS fa_prod_index,
    (sum(one * (label = 'odyssey')::INT) OVER agreement)::INT AS fa_prod_odyssey,
    (sum(one * (label = 'retireease')::INT) OVER agreement)::INT AS fa_prod_retireease,
    (sum(one * (label = 'voyage')::INT) OVER agreement)::INT AS fa_prod_voyage
FROM (SELECT *, if(agreement_id IS NULL, NULL, 1) AS one FROM kept_policies WHERE line = 'fa')
WINDOW agreement AS (PARTITION BY agreement_id)
