WITH summed AS (
    SELECT
        ad_id,
        min(COLUMNS('^(ad_name|ad_group_.*|campaign_.*|platform)$')),
        CAST(sum(impressions) AS BIGINT) AS impressions,
        CAST(sum(ifnull(link_clicks, 0)) AS BIGINT) AS link_clicks,
        CAST(sum(spend) AS DECIMAL(18, 2)) AS spend
    FROM ad_delivery
    GROUP BY ad_id
)
SELECT
    ad_id, ad_name, ad_group_id, ad_group_name, campaign_id, campaign_name, platform,
    text_key AS ad_key, impressions, link_clicks, spend
FROM summed LEFT JOIN text_keys ON spelling = ad_name
