SELECT
    count(DISTINCT department_id) AS departments,
    count(*) AS hired,
    count(*) / nullif(count(DISTINCT department_id), 0) AS mean_hired
FROM (${named_hires})
WHERE hire_year = 2021
