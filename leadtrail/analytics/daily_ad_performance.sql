WITH facts AS (
    SELECT ad_key, date AS report_date, cost, NULL AS email
    FROM keyed_ads
    WHERE platform = 'Social' AND date IS NOT NULL
    UNION ALL
    SELECT ad_key, touch_date, NULL, email FROM paid_touches WHERE ad_key IS NOT NULL
),
summed AS (
    SELECT DISTINCT
        ad_key,
        report_date,
        CAST(sum(ifnull(cost, 0)) OVER that_day AS DECIMAL(18, 2)) AS spend,
        count(DISTINCT email) OVER that_day AS leads,
        CAST(sum(ifnull(cost, 0)) OVER month_so_far AS DECIMAL(18, 2)) AS mtd_spend,
        count(DISTINCT email) OVER month_so_far AS mtd_leads
    FROM facts
    WINDOW
        that_day AS (PARTITION BY ad_key, report_date),
        month_so_far AS (PARTITION BY ad_key, last_day(report_date) ORDER BY report_date)
)
SELECT
    *,
    CAST(0.01 * (
        CAST(mtd_spend * 200 AS BIGINT) // nullif(mtd_leads, 0)
        - CAST(mtd_spend * 100 AS BIGINT) // nullif(mtd_leads, 0)
    ) AS DECIMAL(18, 2)) AS mtd_cost_per_lead
FROM summed
