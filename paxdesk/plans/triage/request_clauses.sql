WITH reviews AS ${valid_requests}
SELECT * FROM ${review_clauses}
