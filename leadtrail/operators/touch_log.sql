-- Every row of the three lead sources, with the outcome of each test on it.
SELECT
    * EXCLUDE (in_field, working, tracked, zone),
    lower(trim(raw_email, ' ')) AS email,
    right(trim(raw_phone, ' '), 10) AS phone,
    CAST(timezone(zone, timezone('UTC', touched_at)) AS DATE) AS touch_date,
    (lower(utm_source) IN ('social_ads', 'sa')) IS TRUE AS paid,
    tracked IS TRUE AS tracked,
    in_field IS TRUE AS in_field,
    CAST((in_field AND working) IS TRUE AS INTEGER) AS is_qualified
FROM (
    SELECT
        'signups' AS source_table, 'signup' AS channel, utm_source, utm_medium,
        email AS raw_email, phone AS raw_phone, date_joined AS touched_at, 'UTC' AS zone,
        course_slug = 'gen' AND marketing_slug = 'gen-signup' AS tracked,
        NULL AS expertise, NULL AS experience, false AS in_field, false AS working
    FROM signups
    UNION ALL
    SELECT
        'inbound', 'inbound', utm_source, utm_medium,
        email, phone_number, form_created_at, 'Asia/Kolkata',
        regexp_full_match(from_source, 'form_([0-9]|10|11)'),
        expertise, years_of_work_experience,
        array_to_string(regexp_extract_all(expertise, '[[:alnum:] /]'), '') = 'Software Developers',
        years_of_work_experience <> 'student'
    FROM inbound
    UNION ALL
    SELECT
        'applications', 'application', utm_source, utm_medium, email, phone,
        ifnull(course_user_apply_form_mapping_created_at, source_last_updated_at), 'Asia/Kolkata',
        coursestructure_slug IN ('sde', 'gen'),
        area_of_expertise, years_of_work_experience, area_of_expertise = 'Software Engineering',
        years_of_work_experience NOT IN ('college', 'school')
            AND best_describes_your_current_role IS DISTINCT FROM 'Student'
    FROM applications
)
