SELECT is_total, airline, count(ticket_id) AS total_tickets, count(*) FILTER (status = 'Open') AS unassigned,
    count(*) FILTER (status = 'In Progress') AS in_progress, unassigned + in_progress AS open_tickets,
    count(*) FILTER (status IN ('Resolved', 'Closed')) AS resolved_tickets,
    count(*) FILTER (priority = 'URGENT') AS urgent_tickets
FROM ${scoped_tickets}
GROUP BY is_total, airline
