SELECT
    c.*,
    if(h.id IS NULL, 'insert', 'update') AS action,
    h.name AS old_name,
    h.hire_datetime AS old_hire_datetime,
    h.department_id AS old_department_id,
    h.job_id AS old_job_id
FROM (${upsert_hire_batches} EXCEPT SELECT * FROM hired_employees) c
LEFT JOIN hired_employees h ON h.id = c.id
