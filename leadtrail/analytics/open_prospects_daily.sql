WITH spells AS (
    SELECT stage, CAST(valid_from AS DATE) AS began, CAST(valid_to AS DATE) AS ended
    FROM prospect_stage_history
),
calendar AS (
    SELECT unnest(['lead', 'prospect', 'session scheduled', 'session done']) AS stage, report_date
    FROM (
        SELECT CAST(unnest(generate_series(min(began), max(began), INTERVAL 1 DAY)) AS DATE)
            AS report_date
        FROM spells
    )
)
SELECT
    stage,
    report_date,
    count(*) FILTER (began = report_date) AS entered,
    count(*) FILTER (ended = report_date) AS exited,
    count(*) FILTER (began <= report_date AND (ended > report_date) IS NOT FALSE) AS standing,
    count(*) FILTER (began < report_date - 14 AND (ended > report_date) IS NOT FALSE) AS stale
FROM calendar LEFT JOIN spells USING (stage)
GROUP BY ALL
