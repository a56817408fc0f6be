WITH moved AS (
    SELECT
        prospect_id,
        stage AS from_stage,
        lead(stage) OVER (PARTITION BY prospect_id ORDER BY spell_no) AS to_stage,
        date_diff('microsecond', valid_from, valid_to) / 3600000000 AS hours
    FROM prospect_stage_history
)
SELECT
    from_stage,
    to_stage,
    count(*) AS moves,
    count(DISTINCT prospect_id) AS prospects,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share,
    avg(hours) AS mean_hours,
    median(hours) AS median_hours
FROM moved
WHERE to_stage IS NOT NULL
GROUP BY from_stage, to_stage
