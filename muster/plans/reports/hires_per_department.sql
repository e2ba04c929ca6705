SELECT
    d.id,
    department,
    count(h.id) AS hired,
    avg(nullif(count(h.id), 0)) OVER () AS mean_hired,
    count(h.id) / nullif(sum(count(h.id)) OVER (), 0) AS share
FROM departments d
LEFT JOIN hired_employees h ON h.department_id = d.id AND year(hire_datetime) = 2021
GROUP BY d.id, department
