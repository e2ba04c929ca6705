SELECT
    id,
    department_id,
    job_id,
    department_id NOT IN (SELECT id FROM departments) AS unknown_department,
    job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs) AS unknown_job
FROM hired_employees
WHERE unknown_department OR unknown_job
