WITH payloads AS (
    SELECT ad_key, json_extract(TRY_CAST(raw_payload AS JSON), '$.actions') AS actions
    FROM keyed_ads
    WHERE platform = 'Social'
),
claims AS (
    SELECT ad_key, sum(TRY_CAST(json_extract_string(action, '$.value') AS BIGINT)) AS claimed
    FROM (SELECT ad_key, unnest(json_extract(actions, '$[*]')) AS action FROM payloads)
    WHERE json_extract_string(action, '$.action_type') = 'lead'
        AND regexp_full_match(json_extract_string(action, '$.value'), '\d{1,9}')
    GROUP BY ad_key
),
received AS (
    SELECT ad_key, count(*) AS arrived FROM paid_touches GROUP BY ad_key
)
SELECT
    ad_key,
    count(*) FILTER (json_type(actions) IS DISTINCT FROM 'ARRAY') AS unreadable_rows,
    CAST(ifnull(max(claimed), 0) AS BIGINT) AS claimed_leads,
    ifnull(max(arrived), 0) AS touches,
    claimed_leads - touches AS gap
FROM payloads LEFT JOIN claims USING (ad_key) LEFT JOIN received USING (ad_key)
GROUP BY ad_key
