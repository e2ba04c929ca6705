-- The hires of known departments; job is null unless it is known too.
SELECT h.*, year(hire_datetime)::INT AS hire_year, department, job
FROM hired_employees h
JOIN departments d ON d.id = h.department_id
LEFT JOIN jobs j ON j.id = h.job_id
