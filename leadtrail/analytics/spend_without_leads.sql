WITH dry AS (
    SELECT
        *,
        lag(report_date) OVER (PARTITION BY ad_key ORDER BY report_date)
            IS DISTINCT FROM report_date - 1 AS opens_run
    FROM daily_ad_performance
    WHERE spend > 0 AND leads = 0
),
runs AS (
    SELECT
        *,
        max(report_date) FILTER (opens_run) OVER (PARTITION BY ad_key ORDER BY report_date)
            AS first_date
    FROM dry
)
SELECT
    ad_key,
    first_date,
    max(report_date) AS last_date,
    CAST(count(*) AS INTEGER) AS dry_days,
    CAST(sum(spend) AS DECIMAL(18, 2)) AS spend
FROM runs
GROUP BY ALL
HAVING dry_days >= 3
