SELECT
    ad_id, date AS delivery_date, ad_name, campaign_name, cost, impressions, outbound_clicks,
    loaded_at, min(loaded_at) OVER (PARTITION BY ad_id, date) AS first_loaded_at
FROM ads
WHERE ad_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ad_id, date
    ORDER BY
        loaded_at DESC, cost DESC, impressions DESC, outbound_clicks DESC,
        ad_name DESC, campaign_name DESC
) = 1
