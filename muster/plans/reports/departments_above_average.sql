SELECT department_id AS id, department, count(*) AS hired
FROM (${named_hires})
WHERE hire_year = 2021
GROUP BY department_id, department
QUALIFY count(*) > avg(count(*)) OVER ()
ORDER BY hired DESC, department_id
