SELECT
    source_table,
    kind,
    count(is_row) AS row_count,
    count(is_row) - count(light) AS nulls,
    count(*) FILTER (light = '') AS empties,
    count(*) FILTER (light <> strict) AS disagreements,
    count(*) FILTER (
        light <> ''
        AND if(kind = 'phone', length(strict) < 10, strict NOT LIKE '_%@_%' OR strict LIKE '%@%@%')
    ) AS malformed,
    count(DISTINCT nullif(light, '')) AS distinct_light,
    count(DISTINCT nullif(strict, '')) AS distinct_strict
FROM (
    SELECT source_table, unnest(['email', 'phone']) AS kind
    FROM unnest(['signups', 'inbound', 'applications', 'crm']) feeds(source_table)
) LEFT JOIN (SELECT *, true AS is_row FROM cleaned_contacts) USING (source_table, kind)
GROUP BY ALL
