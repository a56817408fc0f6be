SELECT
    *,
    CASE
        WHEN (owner IN (SELECT lower(trim(lead_owner, ' ')) FROM roster)) IS NOT TRUE
            THEN 'unknown_owner'
        WHEN (owner IN (SELECT owner FROM roster_periods)) IS NOT TRUE THEN 'other_team'
        WHEN EXISTS (
            SELECT * FROM roster_periods shift
            WHERE shift.owner = assignment.owner
                AND date_trunc('day', assigned_at) BETWEEN opens AND closes
        ) THEN 'last_day'
        ELSE 'outside_period'
    END AS reason,
    prospect_id IN (SELECT prospect_id FROM assigned_prospects) AS counted_elsewhere
FROM first_assignments assignment ANTI JOIN roster_matches USING (prospect_id, owner)
