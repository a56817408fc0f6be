SELECT
    prospect_id, modified_on, event, prospect_stage, current_stage,
    lower(trim(lead_owner, ' ')) AS owner,
    lower(trim(prospect_email, ' ')) AS email,
    lower(trim(mx_alternate_email_id, ' ')) AS alt_email,
    ifnull(right(trim(phone, ' '), 10), '') AS phone,
    loaded_at
FROM crm SEMI JOIN report_dates ON modified_on >= from_date AND modified_on < to_date + 1
WHERE prospect_id IS NOT NULL
