-- All delays from lead creation to each stage, in ascending order.
WITH arrivals AS (
    SELECT prospect_id, current_stage AS stage, min(modified_on) AS reached_at
    FROM crm
    WHERE event = 'StageChange'
        AND current_stage IN ('Prospect', 'Session Scheduled', 'Session Done', 'Enrolled')
    GROUP BY ALL
)
SELECT
    CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
    stage,
    list_sort(list(date_diff('microsecond', created_at, reached_at) / 3600000000)) AS hours
FROM arrivals JOIN prospect_dates USING (prospect_id)
WHERE reached_at >= created_at
GROUP BY ALL
