-- Whether each payment mode in use stands for a single premium.
SELECT
    payment_mode,
    CASE
        WHEN coalesce(payment_mode, '') IN ('', 'Unknown') THEN 1
        WHEN payment_mode ILIKE '%NBL%' OR payment_mode ILIKE '%No Bill%' THEN 1
        ELSE 0
    END AS single_premium,
    count(*) AS row_count
FROM va
GROUP BY ALL
