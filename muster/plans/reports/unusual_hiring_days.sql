WITH days AS (
    SELECT department_id, hire_datetime::DATE AS hire_date, count(*) AS hired
    FROM (${named_hires})
    GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.hired), 0) / 28 AS baseline
FROM days d
LEFT JOIN days e ON e.department_id = d.department_id AND d.hire_date - e.hire_date BETWEEN 1 AND 28
GROUP BY d.department_id, d.hire_date, d.hired
HAVING d.hired >= 5 AND d.hired > 4 * baseline
