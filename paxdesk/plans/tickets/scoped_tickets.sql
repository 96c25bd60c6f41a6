-- Every ticket under its airline and under 'All'; without any ticket, one row of nulls under 'All'.
SELECT false AS is_total, * REPLACE (coalesce(airline, 'Unknown') AS airline) FROM support_tickets
UNION ALL
SELECT * REPLACE ('All' AS airline) FROM (SELECT true AS is_total) LEFT JOIN support_tickets ON true
