-- The CRM log with strictly cleaned contacts.
SELECT
    * EXCLUDE (phone, invisible),
    lower(translate(prospect_email, invisible, '')) AS email,
    lower(translate(mx_alternate_email_id, invisible, '')) AS alt_email,
    ifnull(right(regexp_replace(phone, '\D', '', 'g'), 10), '') AS phone
FROM (
    SELECT *, E' \t\n\f\r' || chr(11) || chr(8204) || chr(8205) || chr(65279) AS invisible FROM crm
)
