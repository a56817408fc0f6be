WITH weighted AS (
    SELECT ad_id, ad_key, spend, ifnull(leads_captured, 0) AS leads, greatest(spend, 0) AS weight
    FROM ad_totals LEFT JOIN lead_metrics USING (ad_key)
    WHERE ad_key IS NOT NULL
)
SELECT
    ad_id, ad_key, spend,
    count(*) OVER shared AS ads_sharing,
    leads AS leads_captured,
    leads * ifnull(weight / nullif(sum(weight) OVER shared, 0), 1 / ads_sharing) AS allocated_leads
FROM weighted
WINDOW shared AS (PARTITION BY ad_key)
QUALIFY ads_sharing > 1
