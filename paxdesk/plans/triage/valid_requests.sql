SELECT DISTINCT * REPLACE (coalesce(nullif(airline, ''), 'Unknown') AS airline)
FROM triage_requests
WHERE length(text) >= 3
