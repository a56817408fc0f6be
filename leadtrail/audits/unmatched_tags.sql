SELECT
    ad_key,
    CASE
        WHEN ad_key IN (SELECT text_key FROM ad_delivery JOIN text_keys ON spelling = ad_name)
            THEN 'renamed'
        WHEN ad_key IN (SELECT ad_key FROM keyed_ads) THEN 'out_of_scope'
        ELSE 'unknown'
    END AS cause,
    count(*) AS touches,
    count(DISTINCT email) AS leads
FROM window_touches ANTI JOIN ad_totals USING (ad_key)
WHERE ad_key IS NOT NULL
GROUP BY ad_key
