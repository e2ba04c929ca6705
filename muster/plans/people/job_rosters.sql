SELECT
    j.id AS job_id,
    job,
    count(h.id) OVER (PARTITION BY j.id ORDER BY hire_datetime, h.id) AS seniority,
    h.id,
    name,
    hire_datetime
FROM jobs j LEFT JOIN hired_employees h ON h.job_id = j.id
