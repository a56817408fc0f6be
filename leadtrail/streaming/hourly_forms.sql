SELECT
    date_trunc('hour', form_created_at + INTERVAL 330 MINUTE) AS hour_start,
    from_source,
    count(*) AS responses,
    count(*) FILTER (is_paid) AS paid,
    count(*) FILTER (is_paid AND ifnull(utm_medium, '') = '') AS paid_untagged
FROM (
    SELECT DISTINCT * EXCLUDE (loaded_at), lower(utm_source) IN ('social_ads', 'sa') AS is_paid
    FROM inbound
)
WHERE form_created_at IS NOT NULL
GROUP BY ALL
