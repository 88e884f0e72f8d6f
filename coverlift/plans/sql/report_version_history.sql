-- The age report of three successive snapshots.
-- uses: model_data_backfill
SELECT
    (year(snapshot_date) - 2019)::INT AS version_no,
    snapshot_date,
    target,
    count(*) AS owners,
    median(age::DOUBLE) AS median,
    year(snapshot_date) = 2022 AS is_latest
FROM model_data_backfill
WHERE year(snapshot_date) >= 2020 AND age IS NOT NULL
GROUP BY snapshot_date, target
