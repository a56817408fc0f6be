WITH entries AS (
    SELECT prospect_id, min(modified_on) AS entered, entered + INTERVAL 720 HOUR AS deadline
    FROM crm
    WHERE event = 'LeadAssigned' AND prospect_id IS NOT NULL AND modified_on IS NOT NULL
    GROUP BY prospect_id
),
changes AS (
    SELECT prospect_id AS id, current_stage AS stage, modified_on AS t
    FROM crm
    WHERE event = 'StageChange'
),
passed AS (
    SELECT *
    FROM entries,
    LATERAL (SELECT min(t) AS one FROM changes
        WHERE id = prospect_id AND stage = 'Prospect' AND t >= entered),
    LATERAL (SELECT min(t) AS two FROM changes
        WHERE id = prospect_id AND stage = 'Session Scheduled' AND t >= one),
    LATERAL (SELECT min(t) AS three FROM changes
        WHERE id = prospect_id AND stage = 'Session Done' AND t >= two),
    LATERAL (SELECT min(t) AS four FROM changes
        WHERE id = prospect_id AND stage = 'Enrolled' AND t >= three)
)
SELECT
    CAST(date_trunc('week', entered) AS DATE) AS week_start,
    count(*) AS assigned,
    count(*) FILTER (one <= deadline) AS prospects,
    count(*) FILTER (two <= deadline) AS sessions_scheduled,
    count(*) FILTER (three <= deadline) AS sessions_done,
    count(*) FILTER (four <= deadline) AS enrolled
FROM passed
GROUP BY ALL
