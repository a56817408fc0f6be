SELECT prospect_id, owner, min(modified_on) AS assigned_at
FROM activity_window
WHERE event IN ('LeadAssigned', 'StageChange') AND prospect_stage = 'Lead'
GROUP BY ALL
