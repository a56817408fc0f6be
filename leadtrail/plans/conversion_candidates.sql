WITH matches AS (
    SELECT sale.*, if(touch.email = sale.email, 1, 2) AS tier, touch.ad_key
    FROM (
        SELECT *, unnest(list_distinct([email, nullif(alt_email, '')])) AS address
        FROM latest_enrollments
    ) sale
    JOIN window_touches touch ON touch.email = sale.address
    UNION ALL BY NAME
    SELECT sale.*, 3 AS tier, touch.ad_key
    FROM latest_enrollments sale
    JOIN window_touches touch ON touch.phone = nullif(sale.phone, '')
    WHERE list_position([sale.email, sale.alt_email], touch.email) IS NULL
)
SELECT email, tier, ad_key, product, sale_date, lead_created_on, count(*) AS touches
FROM matches SEMI JOIN report_dates ON sale_date BETWEEN from_date AND to_date
GROUP BY ALL
