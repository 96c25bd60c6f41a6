SELECT * FROM ${dispatch_tickets}
