-- The chosen premium of every life policy row, and its source.
-- uses: labelled_policies
SELECT line, agreement_id, resolved_premium, source
FROM labelled_policies
WHERE line IN ('perm', 'term', 'ntl')
