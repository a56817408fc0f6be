-- Every source row, with the identifiers it gives. Columns of touches are null for CRM rows.
SELECT
    *,
    [
        'e:' || lower(regexp_replace(address, '[\t-\r \x{200C}\x{200D}\x{FEFF}]', '', 'g'))
        FOR address IN [raw_email, alternate] IF contains(address, '@')
    ] AS email_ids,
    'p:' || nullif(regexp_extract(regexp_replace(raw_phone, '\D', '', 'g'), '\d{10}$'), '')
        AS phone_id,
    list_distinct(email_ids || [phone_id, 'c:' || prospect_id]) AS ids
FROM (
    SELECT * FROM touch_log
    UNION ALL BY NAME
    SELECT
        prospect_id, prospect_email AS raw_email, mx_alternate_email_id AS alternate,
        phone AS raw_phone
    FROM crm
)
