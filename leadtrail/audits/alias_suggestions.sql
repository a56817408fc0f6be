-- DuckDB measures edits in bytes, so each pair is first respelt in an ASCII alphabet of its own.
WITH known AS (
    SELECT DISTINCT ad_key AS known_key FROM keyed_ads WHERE ad_key <> ''
),
unknown AS (
    SELECT ad_key AS tag_key, count(*) AS touches
    FROM paid_touches ANTI JOIN known ON ad_key = known_key
    WHERE ad_key <> ''
    GROUP BY ALL
),
pairs AS (
    SELECT
        *,
        array_to_string(list_distinct(regexp_extract_all(tag_key || known_key, '[[:^ascii:]]')), '')
            AS wide,
        levenshtein(
            translate(tag_key, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(known_key, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ) AS distance
    FROM unknown JOIN known ON abs(length(tag_key) - length(known_key)) <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY tag_key)
)
SELECT
    tag_key,
    min(known_key) AS suggested_key,
    CAST(distance AS INTEGER) AS distance,
    count(*) AS equally_near,
    touches
FROM pairs
WHERE distance <= 2
GROUP BY ALL
