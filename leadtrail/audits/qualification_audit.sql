SELECT
    channel,
    CASE
        WHEN expertise IS NULL THEN 'no_expertise'
        WHEN NOT in_field AND lower(regexp_replace(expertise, '[[:^alpha:]]', '', 'g'))
            = if(channel = 'inbound', 'softwaredevelopers', 'softwareengineering') THEN 'near_miss'
        WHEN NOT in_field THEN 'other_field'
        WHEN experience IS NULL THEN 'no_experience'
        WHEN is_qualified = 0 THEN 'student'
        ELSE 'qualified'
    END AS verdict,
    count(*) AS touches,
    count(DISTINCT email) AS leads
FROM touch_log
WHERE paid AND tracked AND touched_at IS NOT NULL AND channel <> 'signup'
GROUP BY ALL
