-- The last word on each email's sale in each month, whatever the product.
SELECT
    CAST(date_trunc('month', mx_enrolled_on_date) AS DATE) AS sale_month,
    email, alt_email, phone,
    mx_course_enrolled AS product,
    CAST(mx_enrolled_on_date AS DATE) AS sale_date,
    lead_created_on
FROM scrubbed_crm
WHERE prospect_id IS NOT NULL AND email IS NOT NULL AND sale_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale_month, email
    ORDER BY modified_on DESC NULLS FIRST, alt_email, phone, product, sale_date, lead_created_on
) = 1
