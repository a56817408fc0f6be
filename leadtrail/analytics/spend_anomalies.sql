WITH days AS (
    SELECT ad_id, date AS delivery_date, CAST(sum(cost) AS DECIMAL(18, 2)) AS spend
    FROM ads
    WHERE cost IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        today.*,
        CAST(median(CAST(earlier.spend AS DECIMAL(19, 3))) AS DECIMAL(19, 3)) AS baseline,
        CAST(count(*) AS INTEGER) AS baseline_days
    FROM days today
    JOIN days earlier
        ON earlier.ad_id = today.ad_id
        AND today.delivery_date - earlier.delivery_date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT *, if(spend > baseline, 'spike', 'drop') AS direction
FROM compared
WHERE baseline_days >= 7 AND baseline > 0 AND (spend > 3 * baseline OR 3 * spend < baseline)
