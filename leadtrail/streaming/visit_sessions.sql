WITH marked AS (
    SELECT
        *,
        touched_at >= lag(touched_at) OVER (PARTITION BY email ORDER BY touched_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT email, touched_at, channel, ad_key FROM paid_touches WHERE email <> '')
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email ORDER BY touched_at) AS visit
    FROM marked
)
SELECT
    email,
    min(touched_at) AS started_at,
    max(touched_at) AS ended_at,
    count(*) AS touches,
    first(ad_key ORDER BY touched_at, ad_key) AS opening_ad_key,
    bool_or(channel = 'application') AS applied
FROM numbered
GROUP BY email, visit
