-- The rows of the enclosing query's table "issues" gathered per request.
SELECT request_id, airline, count(*)::INT AS total_issues, list_sort(list(DISTINCT department)) AS target_departments,
    list(struct_pack(
        clause_idx, issue_description, department, department_confidence, sentiment, sentiment_confidence, priority,
        is_actionable
    ) ORDER BY clause_idx) AS issues
FROM issues
GROUP BY request_id, airline
