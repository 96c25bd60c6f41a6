WITH texts AS (SELECT ticket_id, issue_description AS judged FROM support_tickets)
SELECT ticket_id, departments[place] AS department, 1.5::DOUBLE * anchor_hits[place] AS score,
    round(anchor_hits[place] / greatest(1, list_sum(anchor_hits)), 4) AS score_share,
    row_number() OVER (PARTITION BY ticket_id ORDER BY anchor_hits[place] DESC, place)::INT AS candidate_rank,
    departments[place] = routed.department AS is_routed
FROM ${assessed_texts} AS routed, generate_series(1, 6) AS places(place)
