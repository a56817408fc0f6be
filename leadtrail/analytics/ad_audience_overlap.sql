WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY ad_key) AS audience
    FROM (SELECT DISTINCT ad_key, email FROM paid_touches WHERE email <> '')
)
SELECT
    a.ad_key AS key_a,
    b.ad_key AS key_b,
    count(*) AS shared,
    a.audience AS audience_a,
    b.audience AS audience_b,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.email = b.email AND a.ad_key < b.ad_key
GROUP BY key_a, key_b, audience_a, audience_b
HAVING shared >= 2
