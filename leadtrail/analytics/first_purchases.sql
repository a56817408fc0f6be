SELECT email, min(mx_enrolled_on_date) AS enrolled_at
FROM scrubbed_crm
WHERE email <> '' AND mx_course_enrolled IN ('SDE', 'GEN') AND mx_enrolled_on_date IS NOT NULL
GROUP BY email
