SELECT
    ['pair', 'department', 'job', 'total'][grouping(department, job) + 1] AS level,
    department,
    job,
    ${quarter_counts},
    count(*) AS hired
FROM (${named_hires})
WHERE hire_year = 2021 AND job IS NOT NULL
GROUP BY CUBE (department, job)
