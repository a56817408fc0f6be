WITH priced AS (
    SELECT *, CAST(spend * 100 AS HUGEINT) AS cents
    FROM ad_totals JOIN lead_metrics USING (ad_key)
    WHERE spend > 0 AND qualified > 0
)
SELECT
    campaign_name,
    CAST(row_number() OVER (
        PARTITION BY campaign_name
        ORDER BY cents * 1000000000000000000 // qualified, qualified DESC, ad_id
    ) AS INTEGER) AS place,
    ad_id, ad_name, spend, qualified,
    CAST(cents // (50 * qualified) - cents // (100 * qualified) AS DECIMAL(18, 0))
        AS cost_per_qualified
FROM priced
QUALIFY place <= 5
