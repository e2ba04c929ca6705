SELECT
    department_id,
    department,
    (row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, job_id))::INT
        AS position,
    job_id,
    job,
    count(*) AS hired,
    count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS share
FROM (${named_hires})
WHERE hire_year = 2021 AND job IS NOT NULL
GROUP BY department_id, department, job_id, job
QUALIFY position <= 3
