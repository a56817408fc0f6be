SELECT
    ad_key,
    count(*) AS assigned,
    count(*) FILTER (is_prospect = 1) AS prospects,
    count(*) FILTER (is_session_scheduled = 1) AS sessions_scheduled,
    count(*) FILTER (is_session_done = 1) AS sessions_done
FROM prospect_ad_links JOIN prospect_contacts USING (prospect_id)
GROUP BY ad_key
