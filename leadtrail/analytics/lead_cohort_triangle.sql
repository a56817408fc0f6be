WITH leads AS (
    SELECT
        CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
        CAST(date_diff('month', created_at, enrolled_at) AS INTEGER) AS month_lag,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM prospect_dates
)
SELECT
    cohort_month, month_lag, cohort_size,
    count(*) AS enrolled,
    CAST(sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY month_lag) AS BIGINT)
        AS cumulative_enrolled,
    cumulative_enrolled / cohort_size AS cumulative_rate
FROM leads
WHERE month_lag >= 0
GROUP BY cohort_month, month_lag, cohort_size
