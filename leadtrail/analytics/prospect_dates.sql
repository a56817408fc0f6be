SELECT prospect_id, min(lead_created_on) AS created_at, min(mx_enrolled_on_date) AS enrolled_at
FROM crm
WHERE prospect_id IS NOT NULL
GROUP BY prospect_id
