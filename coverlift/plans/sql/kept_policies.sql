-- The policy rows that cleaning keeps, each with the list of its holding's riders.
-- uses: labelled_policies, clean_riders
SELECT *
FROM labelled_policies
LEFT JOIN (SELECT hldg_key, list(prod_cd) AS codes FROM clean_riders GROUP BY ALL) USING (hldg_key)
QUALIFY label IS NOT NULL AND (line <> 'di' OR 1 = row_number() OVER (
    PARTITION BY line, agreement_id
    ORDER BY hldg_key, issue_date, di_premium, di_ben, prod_typ_nme, occupation_class
))
