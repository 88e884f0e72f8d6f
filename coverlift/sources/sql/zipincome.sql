-- Median household income by postal code.
SELECT zip AS owner_zip, median_income AS zip_income FROM zipincome
