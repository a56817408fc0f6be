SELECT owner, prospect_id, assigned_at, effective_from, effective_to
FROM first_assignments JOIN roster_periods USING (owner)
WHERE assigned_at BETWEEN opens AND closes
