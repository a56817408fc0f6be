SELECT
    ad_key,
    email,
    min(touched_at) AS first_touch_at,
    max(touched_at) AS last_touch_at,
    first(channel ORDER BY touched_at, channel) AS first_channel,
    max(is_qualified) AS is_qualified
FROM paid_touches
WHERE ad_key IS NOT NULL AND email IS NOT NULL
GROUP BY ALL
