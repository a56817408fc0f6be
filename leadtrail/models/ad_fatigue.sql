WITH days AS (
    SELECT
        ad_id,
        sum(impressions) AS views,
        100 * sum(ifnull(outbound_clicks, 0)) AS weighted_rate,
        date - min(date) OVER (PARTITION BY ad_id) AS age
    FROM ads
    WHERE ad_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ad_id, date
    HAVING views > 0
),
lines AS (
    SELECT
        ad_id,
        CAST(count(*) AS INTEGER) AS active_days,
        CAST(sum(views) AS BIGINT) AS impressions,
        (sum(views) * sum(weighted_rate * age) - sum(views * age) * sum(weighted_rate))
            / (sum(views) * sum(views * age * age) - sum(views * age) * sum(views * age)) AS slope,
        (sum(weighted_rate) - slope * sum(views * age)) / sum(views) AS height
    FROM days
    GROUP BY ad_id
)
SELECT
    ad_id, active_days, impressions,
    if(abs(height) <= 1e-9, 0, height) AS start_ctr,
    if(abs(slope) <= 1e-9, 0, slope) AS daily_change
FROM lines
WHERE active_days >= 7
