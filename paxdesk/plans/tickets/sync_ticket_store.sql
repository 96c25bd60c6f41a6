WITH tickets AS ${commanded_tickets}
SELECT * FROM ${unpurged_tickets}
