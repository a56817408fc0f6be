WITH classified AS (
    SELECT
        channel,
        CASE
            WHEN touched_at IS NULL THEN 'no_time'
            WHEN touch_date NOT BETWEEN (SELECT from_date FROM report_dates)
                AND (SELECT to_date FROM report_dates) THEN 'outside_window'
            WHEN NOT paid THEN 'unpaid_source'
            WHEN NOT tracked THEN 'other_form'
            WHEN ad_key IS NULL THEN 'no_tag'
            WHEN (ad_key IN (SELECT ad_key FROM ad_totals)) IS NOT TRUE THEN 'no_ad'
            WHEN email IS NULL AND phone IS NULL THEN 'no_contact'
            WHEN email IS NULL THEN 'phone_only'
            ELSE 'counted'
        END AS verdict
    FROM touch_log LEFT JOIN tag_resolution USING (utm_medium)
)
SELECT
    channel,
    verdict,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM classified
GROUP BY channel, verdict
