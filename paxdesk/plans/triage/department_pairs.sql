WITH blame AS (SELECT DISTINCT request_id, department FROM ${request_issues} WHERE is_actionable),
counted AS (SELECT *, count(*) OVER (PARTITION BY department) AS n FROM blame)
SELECT a.department AS department_a, b.department AS department_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT request_id) FROM blame) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.request_id = b.request_id AND a.department < b.department
GROUP BY a.department, b.department, a.n, b.n
