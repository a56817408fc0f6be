-- DuckDB divides decimals in floating point, so ratios are rounded in whole numbers instead:
-- n / d, half away from zero, is 2n // d - n // d.
WITH lines AS (
    SELECT
        row_number() OVER (ORDER BY campaign_name, ad_name, ad_id) AS row_no,
        * EXCLUDE (ad_group_id, campaign_id, platform, ad_key),
        m0_sde + m1_sde + m0_gen + m1_gen AS conversions
    FROM ad_outcome_counts
),
with_total AS (
    SELECT * FROM lines
    UNION ALL BY NAME
    SELECT
        count(*) + 1 AS row_no,
        'TOTAL' AS ad_id, 'TOTAL' AS ad_name, 'TOTAL' AS ad_group_name, 'TOTAL' AS campaign_name,
        CAST(sum(spend) AS DECIMAL(18, 2)) AS spend,
        CAST(sum(COLUMNS(* EXCLUDE (row_no, ad_id, ad_name, ad_group_name, campaign_name, spend)))
            AS BIGINT)
    FROM lines
),
priced AS (
    SELECT
        *,
        CAST(spend * 100 AS HUGEINT) AS cents,
        [
            CAST((2 * r[1] // nullif(r[2], 0) - r[1] // nullif(r[2], 0)) * 0.01 AS DECIMAL(18, 2))
            FOR r IN [
                [10000 * link_clicks, impressions],
                [1000 * cents, impressions],
                [cents, link_clicks]
            ]
        ] AS rates,
        [
            CAST(cents // nullif(50 * n, 0) - cents // nullif(100 * n, 0) AS DECIMAL(18, 0))
            FOR n IN [leads_captured, leads_generated, qualified, assigned, conversions]
        ] AS costs
    FROM with_total
)
SELECT
    row_no, ad_id, ad_name, ad_group_name, campaign_name, spend, impressions, link_clicks,
    rates[1] || '%' AS ctr_pct, rates[2] AS cpm, rates[3] AS cost_per_click,
    inbounds, applications,
    leads_captured, costs[1] AS cost_per_captured,
    leads_generated, costs[2] AS cost_per_generated,
    qualified, costs[3] AS cost_per_qualified,
    assigned, costs[4] AS cost_per_assigned,
    prospects, sessions_scheduled, sessions_done, m0_sde, m1_sde, m0_gen, m1_gen,
    conversions, costs[5] AS cost_per_conversion
FROM priced
