-- Every lapse with every return to force within 720 hours.
WITH changes AS (SELECT DISTINCT * FROM policy_changes WHERE op <> 'D')
SELECT
    lapse.change_id AS lapse_change_id,
    back.change_id AS return_change_id,
    agreement_id,
    owner_ssn,
    lapse.changed_at AS lapsed_at,
    back.changed_at AS returned_at
FROM changes AS lapse JOIN changes AS back USING (agreement_id, owner_ssn)
WHERE lapse.policy_status = 'LP'
    AND back.policy_status = 'IF'
    AND back.changed_at > lapse.changed_at
    AND back.changed_at <= lapse.changed_at + INTERVAL 720 HOURS
