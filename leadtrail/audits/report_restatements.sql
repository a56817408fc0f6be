WITH early AS (
    WITH closing AS (SELECT to_date + INTERVAL 27 HOUR AS closed_at FROM report_dates),
    ads AS (SELECT * FROM ads SEMI JOIN closing ON loaded_at <= closed_at),
    signups AS (SELECT * FROM signups SEMI JOIN closing ON loaded_at <= closed_at),
    inbound AS (SELECT * FROM inbound SEMI JOIN closing ON loaded_at <= closed_at),
    applications AS (SELECT * FROM applications SEMI JOIN closing ON loaded_at <= closed_at),
    crm AS (SELECT * FROM crm SEMI JOIN closing ON loaded_at <= closed_at)
    SELECT * FROM {ad_measures}
)
SELECT
    final.ad_id,
    final.measure,
    early.value AS early_value,
    final.value AS final_value,
    CAST(ifnull(final_value, 0) - ifnull(early_value, 0) AS DECIMAL(18, 2)) AS difference
FROM {ad_measures} final
LEFT JOIN early ON early.ad_id IS NOT DISTINCT FROM final.ad_id AND early.measure = final.measure
WHERE early_value IS DISTINCT FROM final_value
