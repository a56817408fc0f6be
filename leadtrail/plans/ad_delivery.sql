SELECT
    ad_id, ad_name, ad_group_id, ad_group_name, campaign_name, platform, date,
    cost AS spend, impressions, outbound_clicks AS link_clicks, loaded_at,
    json_extract_string(TRY_CAST(raw_payload AS JSON), '$.campaign_id') AS campaign_id
FROM ads SEMI JOIN report_dates ON date BETWEEN from_date AND to_date
WHERE platform = 'Social' AND regexp_full_match(campaign_name, 'camp_[0-5]')
