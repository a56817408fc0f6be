WITH RECURSIVE together AS (
    SELECT DISTINCT contact_id, unnest(ids) AS other
    FROM (SELECT unnest(ids) AS contact_id, ids FROM row_identifiers)
),
contacts AS (
    SELECT contact_id, count(*) FILTER (other <> contact_id) > 20 AS is_placeholder
    FROM together
    GROUP BY contact_id
),
links AS (
    SELECT * FROM together
    WHERE contact_id IN (SELECT contact_id FROM contacts WHERE NOT is_placeholder)
        AND other IN (SELECT contact_id FROM contacts WHERE NOT is_placeholder)
),
reached AS (
    SELECT contact_id, contact_id AS member FROM contacts
    UNION
    SELECT reached.contact_id, other FROM reached JOIN links ON links.contact_id = member
)
SELECT contact_id, min(member) AS person_id, count(*) AS cluster_size, is_placeholder
FROM reached JOIN contacts USING (contact_id)
GROUP BY ALL
