WITH journeys AS (
    SELECT
        string_agg(channel, '>' ORDER BY step_no) FILTER (channel IS DISTINCT FROM before) AS path,
        max(step_count) AS steps,
        arg_min(hours_before, step_no) AS hours
    FROM (
        SELECT *, lag(channel) OVER (PARTITION BY email ORDER BY step_no) AS before
        FROM conversion_journeys
    )
    GROUP BY email
)
SELECT
    path,
    count(*) AS buyers,
    count(*) / sum(count(*)) OVER () AS share,
    avg(steps) AS mean_steps,
    avg(hours) AS mean_hours
FROM journeys
GROUP BY path
