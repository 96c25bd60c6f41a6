SELECT request_id, clause_idx, issue_description AS clause FROM ${request_clauses}
