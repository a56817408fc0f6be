WITH history AS (
    SELECT
        prospect_id,
        first(struct_pack(email, alt_email, phone) ORDER BY modified_on, email, alt_email, phone)
            AS earliest,
        list(if(event = 'StageChange', current_stage, NULL)) AS reached
    FROM activity_window SEMI JOIN assigned_prospects USING (prospect_id)
    GROUP BY prospect_id
)
SELECT
    prospect_id,
    earliest.*,
    CAST(list_contains(reached, 'Prospect') AS INTEGER) AS is_prospect,
    CAST(list_contains(reached, 'Session Scheduled') AS INTEGER) AS is_session_scheduled,
    CAST(list_contains(reached, 'Session Done') AS INTEGER) AS is_session_done
FROM history
