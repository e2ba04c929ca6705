SELECT department, job, 'Q' || quarter(hire_datetime) AS quarter, count(*) AS hired
FROM (${named_hires})
WHERE hire_year = 2021 AND job IS NOT NULL
GROUP BY ALL
