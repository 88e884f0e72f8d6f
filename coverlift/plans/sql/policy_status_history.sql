-- The periods of each policy's status.
WITH states AS (
    SELECT DISTINCT ON (agreement_id, owner_ssn, changed_at)
        agreement_id, owner_ssn, changed_at,
        op = 'D' AS deleted,
        if(op = 'D', NULL, policy_status) AS policy_status
    FROM policy_changes
    ORDER BY change_id DESC
), starts AS (
    SELECT *
    FROM states
    WINDOW policy AS (PARTITION BY agreement_id, owner_ssn ORDER BY changed_at)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER policy
        OR policy_status IS DISTINCT FROM lag(policy_status) OVER policy
)
SELECT
    agreement_id, owner_ssn, policy_status,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY agreement_id, owner_ssn ORDER BY changed_at) AS valid_to
FROM starts
QUALIFY NOT deleted
