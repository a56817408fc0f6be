WITH activity AS (
    SELECT *, (ifnull(modified_on, TIMESTAMP '-infinity'), loaded_at) AS recency
    FROM crm
    WHERE prospect_id IS NOT NULL
)
SELECT
    prospect_id,
    arg_max(prospect_email, (recency, prospect_email)) AS prospect_email,
    arg_max(phone, (recency, phone)) AS phone,
    arg_max(lead_owner, (recency, lead_owner)) AS lead_owner,
    arg_max(current_stage, (recency, current_stage)) AS current_stage,
    arg_max(mx_course_enrolled, (recency, mx_course_enrolled)) AS mx_course_enrolled,
    min(modified_on) AS first_activity_at,
    max(modified_on) AS last_activity_at
FROM activity
GROUP BY prospect_id
