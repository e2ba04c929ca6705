SELECT h.*, department, job
FROM hired_employees h
LEFT JOIN departments d ON d.id = h.department_id
LEFT JOIN jobs j ON j.id = h.job_id
