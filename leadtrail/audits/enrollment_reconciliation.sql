SELECT
    email, sale.product, sale.sale_date, ad_key,
    CASE
        WHEN (sale.product IN ('SDE', 'GEN')) IS NOT TRUE THEN 'other_product'
        WHEN sale.sale_date NOT BETWEEN from_date AND to_date THEN 'outside_window'
        WHEN tier IS NULL THEN 'no_touch'
        WHEN ad_key IS NULL THEN 'no_tag'
        WHEN (month_lag IN (0, 1)) IS NOT TRUE THEN 'other_cohort'
        WHEN ad_key IN (SELECT ad_key FROM ad_totals) THEN 'counted'
        ELSE 'no_ad'
    END AS verdict
FROM chosen_enrollments sale
JOIN report_dates ON sale_month = date_trunc('month', from_date)
LEFT JOIN conversion_winners USING (email)
