SELECT
    campaign_name,
    delivery_date,
    count(*) AS ads,
    CAST(sum(cost) AS DECIMAL(18, 2)) AS spend,
    CAST(sum(impressions) AS BIGINT) AS impressions,
    CAST(sum(ifnull(outbound_clicks, 0)) AS BIGINT) AS link_clicks
FROM ad_delivery_upsert
GROUP BY ALL
