WITH fits AS (
    SELECT
        campaign_name,
        count(*) AS ads,
        count(*) >= 3 AND count(DISTINCT spend) > 1 AS can_fit,
        count(DISTINCT leads_captured) > 1 AS is_sloped,
        regr_intercept(ln(leads_captured), ln(spend)) AS height,
        regr_slope(ln(leads_captured), ln(spend)) AS slope,
        corr(ln(leads_captured), ln(spend)) AS r
    FROM ad_totals JOIN lead_metrics USING (ad_key)
    WHERE spend > 0 AND leads_captured > 0
    GROUP BY campaign_name
)
SELECT
    campaign_name,
    ads,
    if(can_fit, height, NULL) AS intercept,
    if(can_fit, slope, NULL) AS elasticity,
    if(can_fit AND is_sloped, r * r, NULL) AS r_squared
FROM fits
