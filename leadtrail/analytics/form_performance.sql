WITH responses AS (
    SELECT from_source, nullif(lower(trim(email, ' ')), '') AS person, form_created_at
    FROM inbound
    WHERE form_created_at IS NOT NULL AND lower(utm_source) IN ('social_ads', 'sa')
)
SELECT
    from_source,
    regexp_full_match(from_source, 'form_([0-9]|10|11)') IS TRUE AS allowed,
    count(*) AS responses,
    count(DISTINCT person) AS leads,
    count(DISTINCT person) FILTER (bought) AS enrolled,
    enrolled / nullif(leads, 0) AS enrollment_rate
FROM (
    SELECT *, EXISTS (
        SELECT * FROM crm
        WHERE lower(trim(prospect_email, ' ')) = person
            AND mx_enrolled_on_date >= date_trunc('day', form_created_at)
    ) AS bought
    FROM responses
)
GROUP BY from_source
