-- The owners and buyers left after each selection rule.
-- uses: tenure_recency, planning_flag, life_rollup
WITH owners AS (
    SELECT
        count(*) FILTER (in_outcome AND line = 'dis_inc') > 0 AS buys,
        CASE
            WHEN NOT bool_or(in_force) THEN 1
            WHEN NOT bool_or(purchased AND issue_date >= DATE '2016-01-01') THEN 2
            WHEN owner_ssn NOT IN (SELECT owner_ssn FROM eligible_cohort) THEN 3
            WHEN owner_ssn IN (SELECT owner_ssn FROM tenure_recency WHERE recent_purchase <= 0.25) THEN 4
            WHEN owner_ssn NOT IN (SELECT owner_ssn FROM planning_flag) THEN 5
            WHEN owner_ssn IN (SELECT owner_ssn FROM life_rollup WHERE perm_rider_ltcr > 0) THEN 6
            ELSE 7
        END AS reached
    FROM purchase_history
    GROUP BY owner_ssn
), stages AS (
    SELECT stage_no, stage, count(reached) AS owners, count(*) FILTER (buys) AS buyers
    FROM (VALUES
        (1, 'history'), (2, 'in_force'), (3, 'recent'), (4, 'lacks_target'),
        (5, 'quiet_period'), (6, 'planning_record'), (7, 'no_long_term_care')
    ) AS named(stage_no, stage)
    LEFT JOIN owners ON reached >= stage_no
    GROUP BY ALL
)
SELECT *, coalesce(lag(owners) OVER (ORDER BY stage_no) - owners, 0) AS removed FROM stages
