SELECT
    ad_key,
    count(*) FILTER (product = 'SDE' AND month_lag = 0) AS m0_sde,
    count(*) FILTER (product = 'SDE' AND month_lag = 1) AS m1_sde,
    count(*) FILTER (product = 'GEN' AND month_lag = 0) AS m0_gen,
    count(*) FILTER (product = 'GEN' AND month_lag = 1) AS m1_gen,
    count(*) FILTER (month_lag IN (0, 1)) AS conversions
FROM conversion_winners
WHERE ad_key IS NOT NULL
GROUP BY ad_key
