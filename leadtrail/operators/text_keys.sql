-- The key of every text that names an ad: ad names, tracking tags and both sides of the aliases.
SELECT
    spelling,
    lower(array_to_string(regexp_extract_all(spelling, '[^_[:space:]-]+'), ' ')) AS text_key
FROM (
    SELECT ad_name AS spelling FROM ads
    UNION SELECT utm_medium FROM signups
    UNION SELECT utm_medium FROM inbound
    UNION SELECT utm_medium FROM applications
    UNION SELECT unnest([utm_medium_variant, correct_ad_name]) FROM aliases
)
WHERE spelling IS NOT NULL
