-- One row per agreement, owner and insured person.
SELECT * FROM demographics
