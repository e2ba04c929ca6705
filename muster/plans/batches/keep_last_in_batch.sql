SELECT
    batch_id, id, name, hire_datetime, department_id, job_id, seq, count(*) OVER w - 1 AS superseded
FROM (SELECT DISTINCT * FROM hire_batches WHERE ${row_is_complete})
WINDOW w AS (PARTITION BY batch_id, id)
QUALIFY seq = max(seq) OVER w
