WITH placed AS (
    SELECT * FROM (SELECT 'ad_group' AS rollup_level, * FROM ad_totals)
    UNION ALL BY NAME SELECT 'campaign' AS rollup_level, * EXCLUDE (ad_group_id) FROM ad_totals
    UNION ALL BY NAME
    SELECT 'total' AS rollup_level, * EXCLUDE (campaign_name, ad_group_id) FROM ad_totals
),
grouped AS (
    SELECT
        rollup_level, campaign_name, ad_group_id,
        count(*) AS ads,
        CAST(sum(spend) AS DECIMAL(18, 2)) AS spend,
        CAST(sum(impressions) AS BIGINT) AS impressions,
        CAST(sum(link_clicks) AS BIGINT) AS link_clicks,
        list(ad_key) AS ad_keys
    FROM placed
    GROUP BY ALL
),
counted AS (
    SELECT
        * EXCLUDE (ad_keys),
        (SELECT count(DISTINCT email) FROM window_touches WHERE list_contains(ad_keys, ad_key))
            AS leads,
        (
            SELECT count(*) FROM conversion_winners
            WHERE month_lag IN (0, 1) AND list_contains(ad_keys, ad_key)
        ) AS conversions
    FROM grouped
)
SELECT
    *,
    CAST(0.01 * (
        CAST(spend * 200 AS BIGINT) // nullif(leads, 0)
        - CAST(spend * 100 AS BIGINT) // nullif(leads, 0)
    ) AS DECIMAL(18, 2)) AS cost_per_lead
FROM counted
