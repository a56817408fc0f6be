-- The email and the phone of every source row, cleaned both ways.
SELECT
    source_table,
    unnest(['email', 'phone']) AS kind,
    unnest([lower(trim(raw_email, ' ')), right(trim(raw_phone, ' '), 10)]) AS light,
    unnest([
        lower(regexp_replace(raw_email, '[\t-\r \x{200C}\x{200D}\x{FEFF}]', '', 'g')),
        right(regexp_replace(raw_phone, '\D', '', 'g'), 10)
    ]) AS strict
FROM (
    SELECT source_table, raw_email, raw_phone FROM touch_log
    UNION ALL SELECT 'crm', prospect_email, phone FROM crm
)
