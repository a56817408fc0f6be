WITH leads AS (
    SELECT
        CAST(created_at AS DATE) AS created,
        CAST(enrolled_at AS DATE) AS sold,
        (SELECT CAST(max(modified_on) AS DATE) FROM crm) AS study_end
    FROM prospect_dates
),
ages AS (
    SELECT
        CAST(least(sold, study_end) - created AS INTEGER) AS age_days,
        CAST(sum(count(*)) OVER (ORDER BY age_days DESC) AS BIGINT) AS at_risk,
        count(*) FILTER (sold <= study_end) AS enrolled,
        count(*) - enrolled AS censored
    FROM leads
    WHERE created <= study_end AND (sold < created) IS NOT TRUE
    GROUP BY age_days
)
SELECT *, 1 - product(1 - enrolled / at_risk) OVER (ORDER BY age_days) AS enrolled_share FROM ages
