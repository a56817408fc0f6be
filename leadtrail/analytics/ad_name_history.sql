WITH daily AS (
    SELECT ad_id, date, first(ad_name ORDER BY loaded_at DESC, ad_name) AS ad_name
    FROM ads
    WHERE ad_id IS NOT NULL AND date IS NOT NULL AND ad_name IS NOT NULL
    GROUP BY ALL
),
spells AS (
    SELECT ad_id, ad_name, min(date) AS first_date, max(date) AS last_date
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY ad_id ORDER BY date)
                - row_number() OVER (PARTITION BY ad_id, ad_name ORDER BY date) AS island
        FROM daily
    )
    GROUP BY ad_id, ad_name, island
)
SELECT
    ad_id, row_number() OVER history AS spell_no, ad_name, text_key AS ad_key,
    first_date, last_date,
    (lag(text_key) OVER history <> text_key) IS TRUE AS key_changed
FROM spells JOIN text_keys ON spelling = ad_name
WINDOW history AS (PARTITION BY ad_id ORDER BY first_date)
