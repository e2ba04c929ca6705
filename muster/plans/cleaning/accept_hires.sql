SELECT row_no, id, name, hire_datetime, department_id, job_id
FROM (${typed_staged_hires})
WHERE outcome = 'accepted'
