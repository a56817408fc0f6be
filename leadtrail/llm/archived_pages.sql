SELECT
    page_id, payload_bytes, payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to,
    url
FROM (
    SELECT
        page_id, url, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response_id
    FROM (SELECT page_id, url, ifnull(html, '') AS payload FROM pages)
)
