-- The model table for every yearly snapshot and target line, before the planning rule.
-- uses: yearly_holdings, parsed_plans, product_lines
WITH owners AS (
    SELECT
        snapshot_date,
        offered.line AS target_line,
        owner_ssn,
        (count(*) FILTER (in_outcome AND bought.line = offered.line) > 0)::INT AS target,
        max(round((snapshot_date - issue_date) / 365, 1)) FILTER (purchased) AS client_years,
        min(round((snapshot_date - issue_date) / 365, 1)) FILTER (purchased) AS recent_purchase
    FROM yearly_history AS bought, product_lines AS offered
    GROUP BY snapshot_date, offered.line, owner_ssn
    HAVING bool_or(in_force)
        AND bool_or(purchased AND issue_date >= snapshot_date - INTERVAL 6 YEARS)
        AND count(*) FILTER (in_force AND bought.line = offered.line) = 0
), profiles AS (
    SELECT DISTINCT ON (owner_ssn) owner_ssn, zip_income, owner_dob
    FROM recognised_clients
    ORDER BY owner_ssn, owner_gender, zip_income, owner_dob
), plans AS (
    SELECT hashed_gov_id AS owner_ssn, min(first_plan) AS first_plan FROM parsed_plans GROUP BY ALL
)
SELECT
    snapshot_date,
    target_line,
    plans.owner_ssn IS NOT NULL AS has_plan,
    owner_ssn,
    target,
    zip_income,
    round((snapshot_date - owner_dob) / 365)::INT AS age,
    client_years,
    recent_purchase,
    coalesce(first_plan < snapshot_date, false)::INT AS fp_client,
    yearly_holdings.* EXCLUDE (snapshot_date, owner_ssn, perm_rider_ltcr)
FROM owners
JOIN profiles USING (owner_ssn)
LEFT JOIN plans USING (owner_ssn)
LEFT JOIN yearly_holdings USING (snapshot_date, owner_ssn)
WHERE recent_purchase > 0.25 AND coalesce(perm_rider_ltcr, 0) = 0
