SELECT
    email,
    row_number() OVER (PARTITION BY email ORDER BY touched_at, ad_key, channel) AS step_no,
    count(*) OVER (PARTITION BY email) AS step_count,
    ad_key, channel, touched_at, enrolled_at,
    date_diff('microsecond', touched_at, enrolled_at) / 3600000000 AS hours_before
FROM (SELECT DISTINCT email, touched_at, ad_key, channel FROM paid_touches)
JOIN first_purchases USING (email)
WHERE ad_key IS NOT NULL AND touched_at BETWEEN enrolled_at - INTERVAL 720 HOUR AND enrolled_at
