-- The last change of each agreement and owner.
SELECT DISTINCT ON (agreement_id, owner_ssn)
    agreement_id, owner_ssn, change_id, changed_at, policy_status, owner_zip, op = 'D' AS is_deleted
FROM policy_changes
ORDER BY changed_at DESC, change_id DESC
