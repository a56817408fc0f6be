SELECT
    ad_key,
    count(DISTINCT email) FILTER (channel = 'signup') AS signups,
    count(DISTINCT email) FILTER (channel = 'inbound') AS inbounds,
    count(DISTINCT email) FILTER (channel = 'application') AS applications,
    count(DISTINCT email) AS leads_captured,
    count(DISTINCT channel || email) FILTER (channel <> 'signup') AS leads_generated,
    count(DISTINCT ifnull(email, phone)) FILTER (is_qualified = 1) AS qualified
FROM window_touches
WHERE ad_key IS NOT NULL
GROUP BY ad_key
