WITH named AS (
    SELECT * FROM identity_clusters WHERE NOT is_placeholder
),
resolved AS (
    SELECT
        ad_key, email, is_qualified, touch_date,
        ifnull(by_email.person_id, by_phone.person_id) AS person,
        min(touch_date) OVER (PARTITION BY person) AS first_date
    FROM row_identifiers
    LEFT JOIN tag_resolution USING (utm_medium)
    LEFT JOIN named by_email ON by_email.contact_id = email_ids[1]
    LEFT JOIN named by_phone ON by_phone.contact_id = phone_id
    WHERE paid AND tracked
)
SELECT
    ad_key,
    count(DISTINCT email) AS leads_captured,
    count(DISTINCT person) AS people,
    count(DISTINCT person) FILTER (is_qualified = 1) AS qualified_people,
    count(DISTINCT person) FILTER (first_date >= from_date) AS new_people
FROM resolved JOIN report_dates ON touch_date BETWEEN from_date AND to_date
WHERE ad_key IS NOT NULL
GROUP BY ad_key
