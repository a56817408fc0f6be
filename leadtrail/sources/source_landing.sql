SELECT
    source_table,
    CAST(moment AS DATE) AS event_date,
    count(*) AS row_count,
    count(*) FILTER (loaded_at >= CAST(moment AS DATE) + 3) AS late_rows,
    max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'ads' AS source_table, date AS moment, loaded_at FROM ads
    UNION ALL SELECT 'signups', date_joined, loaded_at FROM signups
    UNION ALL SELECT 'inbound', form_created_at + INTERVAL 330 MINUTE, loaded_at FROM inbound
    UNION ALL
    SELECT
        'applications',
        ifnull(course_user_apply_form_mapping_created_at, source_last_updated_at)
            + INTERVAL 330 MINUTE,
        loaded_at
    FROM applications
    UNION ALL SELECT 'crm', modified_on, loaded_at FROM crm
)
GROUP BY ALL
