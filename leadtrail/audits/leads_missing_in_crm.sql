SELECT
    email,
    min(touched_at) AS first_touch_at,
    max(touched_at) AS last_touch_at,
    count(DISTINCT ad_key) AS ad_keys,
    max(is_qualified) AS is_qualified
FROM paid_touches
WHERE email <> ''
GROUP BY email
HAVING bool_or(
    email IN (SELECT unnest([email, alt_email]) FROM scrubbed_crm)
    OR nullif(phone, '') IN (SELECT phone FROM scrubbed_crm)
) IS NOT TRUE
