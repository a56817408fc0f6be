SELECT
    prospect_id,
    ad_key,
    bool_or(contact LIKE 'e:%') AS by_email,
    bool_or(contact LIKE 'p:%') AS by_phone
FROM (
    SELECT
        prospect_id,
        unnest(['e:' || email, 'e:' || nullif(alt_email, ''), 'p:' || phone]) AS contact
    FROM prospect_contacts
)
JOIN touch_index USING (contact)
GROUP BY ALL
