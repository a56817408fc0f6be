WITH rostered AS (
    SELECT owner, CAST(count(DISTINCT day) AS INTEGER) AS roster_days
    FROM (SELECT from_date + unnest(range(to_date - from_date + 1))::INT AS day FROM report_dates)
    JOIN roster_periods ON day BETWEEN opens AND closes
    WHERE owner IS NOT NULL
    GROUP BY owner
)
SELECT
    owner,
    roster_days,
    count(prospect_id) AS assigned,
    count(*) FILTER (is_prospect = 1) AS prospects,
    count(*) FILTER (is_session_scheduled = 1) AS sessions_scheduled,
    count(*) FILTER (is_session_done = 1) AS sessions_done,
    assigned / roster_days AS assigned_per_day
FROM rostered
LEFT JOIN assigned_prospects USING (owner)
LEFT JOIN prospect_contacts USING (prospect_id)
GROUP BY owner, roster_days
