-- Fixed annuities.
SELECT * FROM fa
