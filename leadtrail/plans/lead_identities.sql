SELECT
    ad_key,
    ifnull(email, phone) AS identity_key,
    max(is_qualified) AS is_qualified,
    CAST(count(email) > 0 AS INTEGER) AS has_email,
    CAST(bool_or(channel = 'signup') AS INTEGER) AS in_signup,
    CAST(bool_or(channel = 'inbound') AS INTEGER) AS in_inbound,
    CAST(bool_or(channel = 'application') AS INTEGER) AS in_application
FROM window_touches
WHERE ad_key IS NOT NULL AND identity_key IS NOT NULL
GROUP BY ALL
