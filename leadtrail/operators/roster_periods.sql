SELECT
    lower(trim(lead_owner, ' ')) AS owner,
    effective_from,
    effective_to,
    date_trunc('day', effective_from) AS opens,
    ifnull(date_trunc('day', effective_to), TIMESTAMP 'infinity') AS closes
FROM roster
WHERE user_role = 'Sales' AND course = 'AI'
