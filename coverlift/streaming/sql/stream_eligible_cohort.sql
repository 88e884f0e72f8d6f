-- Once the stream is exhausted, the maintained list is the batch cohort with its label.
-- uses: outcome_labels
SELECT owner_ssn, policies_in_force, dis_inc AS target
FROM eligible_cohort JOIN outcome_labels USING (owner_ssn)
