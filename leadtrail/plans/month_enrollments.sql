SELECT
    CAST(date_trunc('month', mx_enrolled_on_date) AS DATE) AS sale_month,
    email, alt_email, phone,
    mx_course_enrolled AS product,
    CAST(mx_enrolled_on_date AS DATE) AS sale_date,
    lead_created_on, modified_on, loaded_at
FROM scrubbed_crm SEMI JOIN report_dates ON last_day(mx_enrolled_on_date) = last_day(from_date)
WHERE prospect_id IS NOT NULL
