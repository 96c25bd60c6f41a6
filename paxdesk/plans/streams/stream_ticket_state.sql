SELECT ticket_id, airline, department, priority, status, updated_at, resolution_notes FROM ${commanded_tickets}
