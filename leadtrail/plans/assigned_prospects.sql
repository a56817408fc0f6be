SELECT prospect_id, owner, assigned_at, effective_from
FROM roster_matches
QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY effective_from DESC, owner) = 1
