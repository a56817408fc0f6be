WITH enquiries AS (
    SELECT lower(trim(email, ' ')) AS email, form_created_at
    FROM inbound
    WHERE form_created_at IS NOT NULL AND lower(utm_source) IN ('social_ads', 'sa')
),
assignments AS (
    SELECT lower(trim(prospect_email, ' ')) AS assignee, modified_on
    FROM crm
    WHERE event = 'LeadAssigned'
)
SELECT
    email,
    form_created_at,
    min(modified_on) AS assigned_at,
    if(assigned_at IS NULL, 'missed', 'assigned') AS status
FROM enquiries
LEFT JOIN assignments
    ON assignee = email
    AND modified_on BETWEEN form_created_at AND form_created_at + INTERVAL 24 HOUR
WHERE email <> ''
GROUP BY email, form_created_at
