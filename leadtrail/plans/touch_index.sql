SELECT DISTINCT contact, ad_key
FROM (
    SELECT unnest(['e:' || email, 'p:' || nullif(phone, '')]) AS contact, ad_key
    FROM window_touches
)
WHERE contact IS NOT NULL AND ad_key IS NOT NULL
