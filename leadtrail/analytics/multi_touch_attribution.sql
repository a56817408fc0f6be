SELECT
    ad_key,
    count(DISTINCT email) AS buyers,
    count(*) FILTER (step_no = 1) AS first_touch,
    count(*) FILTER (step_no = step_count) AS last_touch,
    sum(1 / step_count) AS linear,
    sum(CASE
        WHEN step_count = 1 THEN 1
        WHEN step_count = 2 THEN 0.5
        WHEN step_no IN (1, step_count) THEN 0.4
        ELSE 0.2 / (step_count - 2)
    END) AS position_based,
    sum(decayed) AS time_decay
FROM (
    SELECT
        *,
        pow(0.5, hours_before / 168)
            / sum(pow(0.5, hours_before / 168)) OVER (PARTITION BY email) AS decayed
    FROM conversion_journeys
)
GROUP BY ad_key
