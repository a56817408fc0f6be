WITH corrections AS (
    SELECT variant.text_key, target.text_key AS corrected_key
    FROM aliases
    JOIN text_keys variant ON variant.spelling = utm_medium_variant
    JOIN text_keys target ON target.spelling = correct_ad_name
)
SELECT
    utm_medium,
    text_key AS tag_key,
    ifnull(corrected_key, text_key) AS ad_key,
    corrected_key IS NOT NULL AS aliased,
    count(*) AS touches
FROM touch_log
JOIN text_keys ON spelling = utm_medium
LEFT JOIN corrections USING (text_key)
GROUP BY ALL
