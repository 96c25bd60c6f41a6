-- Every clause with its verdict and all columns of its request.
WITH texts AS (SELECT *, issue_description AS judged FROM ${request_clauses}),
assessed AS ${assessed_texts}
SELECT * FROM ${graded_texts}
