SELECT
    email, tier, ad_key, product, sale_date,
    CAST(date_diff('month', lead_created_on, sale_date) AS INTEGER) AS month_lag
FROM conversion_candidates
QUALIFY row_number() OVER (PARTITION BY email ORDER BY tier, ad_key) = 1
