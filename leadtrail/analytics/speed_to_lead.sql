WITH firsts AS (
    SELECT prospect_id, lower(trim(prospect_email, ' ')) AS email, modified_on AS assigned_at
    FROM crm
    WHERE event = 'LeadAssigned' AND prospect_id IS NOT NULL AND modified_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY assigned_at, email) = 1
)
SELECT
    firsts.*, touched_at, ad_key, channel,
    date_diff('microsecond', touched_at, assigned_at) / 3600000000 AS wait_hours
FROM firsts
LEFT JOIN paid_touches touch
    ON touch.email = nullif(firsts.email, '') AND touched_at <= assigned_at
QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY touched_at DESC, ad_key, channel) = 1
