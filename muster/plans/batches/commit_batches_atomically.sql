SELECT id, name, hire_datetime, department_id, job_id, batch_id
FROM (${hire_versions})
ANTI JOIN (SELECT batch_id FROM hire_batches WHERE NOT ${row_is_complete}) USING (batch_id)
QUALIFY seq IS NOT DISTINCT FROM max(seq) OVER (PARTITION BY id)
