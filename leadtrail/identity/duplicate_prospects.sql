SELECT
    prospect_id,
    first(prospect_id) OVER (person ORDER BY created_at, prospect_id) AS survivor_id,
    created_at,
    count(*) OVER person AS group_size,
    count(enrolled_at) OVER person AS enrolled_records
FROM prospect_dates JOIN identity_clusters ON contact_id = 'c:' || prospect_id
WINDOW person AS (PARTITION BY person_id)
QUALIFY group_size > 1
