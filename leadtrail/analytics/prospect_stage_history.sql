WITH changes AS (
    SELECT prospect_id, modified_on, max(lower(trim(current_stage, ' '))) AS stage
    FROM crm
    WHERE event = 'StageChange'
        AND prospect_id IS NOT NULL AND modified_on IS NOT NULL AND current_stage IS NOT NULL
    GROUP BY prospect_id, modified_on
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY prospect_id ORDER BY modified_on)
)
SELECT
    prospect_id,
    row_number() OVER history AS spell_no,
    stage,
    modified_on AS valid_from,
    lead(modified_on) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY prospect_id ORDER BY modified_on)
