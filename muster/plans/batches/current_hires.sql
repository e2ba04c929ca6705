SELECT id, name, hire_datetime, department_id, job_id, seq
FROM (${hire_versions})
QUALIFY seq IS NOT DISTINCT FROM max(seq) OVER (PARTITION BY id)
