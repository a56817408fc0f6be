-- The figures that are watched for restatements, one row per ad and measure.
SELECT
    ad_id,
    unnest([
        'spend', 'impressions', 'link_clicks', 'leads_captured', 'qualified', 'assigned',
        'conversions'
    ]) AS measure,
    CAST(unnest([
        spend, impressions, link_clicks, leads_captured, qualified, assigned,
        m0_sde + m1_sde + m0_gen + m1_gen
    ]) AS DECIMAL(18, 2)) AS value
FROM ad_outcome_counts
