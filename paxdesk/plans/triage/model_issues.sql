-- Like request_issues, with the deployed model deciding what the word lists leave neutral.
WITH texts AS (SELECT *, issue_description AS judged FROM ${request_clauses}),
assessed AS ${model_assessed_texts}
SELECT * FROM ${graded_texts}
