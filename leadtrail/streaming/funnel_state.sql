SELECT prospect_id, owner, assigned_at, is_prospect, is_session_scheduled, is_session_done
FROM assigned_prospects JOIN prospect_contacts USING (prospect_id)
