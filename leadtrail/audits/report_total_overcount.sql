WITH pairs AS (
    SELECT 'leads_captured' AS measure, ad_key, email AS person FROM window_touches
    UNION SELECT 'qualified', ad_key, identity_key FROM lead_identities WHERE is_qualified = 1
    UNION SELECT 'assigned', ad_key, prospect_id FROM prospect_ad_links
    UNION SELECT 'conversions', ad_key, email FROM conversion_winners WHERE month_lag IN (0, 1)
)
SELECT
    measure,
    count(person) AS reported,
    count(DISTINCT (ad_key, person)) FILTER (person IS NOT NULL) AS per_key,
    count(DISTINCT person) AS people
FROM (SELECT unnest(['leads_captured', 'qualified', 'assigned', 'conversions']) AS measure)
LEFT JOIN (SELECT * FROM pairs JOIN ad_totals USING (ad_key)) USING (measure)
GROUP BY measure
