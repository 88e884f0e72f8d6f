-- Every numeric feature of every modelled owner on each yearly snapshot, at two decimals.
-- uses: model_data_backfill
SELECT
    snapshot_date, owner_ssn, target, feature,
    round(raw_value, 2) AS value,
    NOT regexp_matches(feature, '_rider_|_ecp|_single_|fp_client') AS is_continuous
FROM (
    SELECT snapshot_date, owner_ssn, target, COLUMNS(
        lambda name: NOT regexp_matches(name, '_date$|_ssn$|target|_dbr$|_risk$|_prod$')
    )::DOUBLE
    FROM model_data_backfill
) UNPIVOT INCLUDE NULLS (
    raw_value FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date, owner_ssn, target)))
)
