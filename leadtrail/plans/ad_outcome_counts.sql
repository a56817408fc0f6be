WITH counts AS (
    SELECT * FROM lead_metrics
    UNION ALL BY NAME SELECT * FROM sales_funnel
    UNION ALL BY NAME SELECT * EXCLUDE (conversions) FROM conversion_attribution
)
SELECT ad.*, CAST(ifnull(max(COLUMNS(counts.* EXCLUDE (ad_key))), 0) AS BIGINT)
FROM ad_totals ad LEFT JOIN counts ON counts.ad_key = ad.ad_key
GROUP BY ALL
