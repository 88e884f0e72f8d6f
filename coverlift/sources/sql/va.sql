-- Variable annuities.
SELECT * FROM va
