WITH months AS (
    SELECT
        ad_key,
        CAST(date_trunc('month', report_date) AS DATE) AS month_start,
        arg_max(mtd_spend, report_date) AS spend,
        arg_max(mtd_leads, report_date) AS leads
    FROM daily_ad_performance
    GROUP BY ALL
)
SELECT
    this.*,
    prior.spend AS previous_spend,
    prior.leads AS previous_leads,
    CASE WHEN this.spend > 0 AND this.leads > 0 AND prior.spend > 0 AND prior.leads > 0
        THEN (this.spend / this.leads) / (prior.spend / prior.leads)
    END AS cost_ratio
FROM months this
LEFT JOIN months prior
    ON prior.ad_key = this.ad_key AND last_day(prior.month_start) + 1 = this.month_start
