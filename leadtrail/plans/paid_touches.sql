SELECT channel, ad_key, email, phone, is_qualified, touched_at, touch_date
FROM touch_log LEFT JOIN tag_resolution USING (utm_medium)
WHERE paid AND tracked AND touched_at IS NOT NULL
