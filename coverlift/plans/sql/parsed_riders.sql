-- Riders with the holding key read from text.
SELECT
    try_cast(regexp_extract(hldg_key, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS hldg_key,
    prod_cd
FROM riders
