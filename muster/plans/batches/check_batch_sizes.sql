SELECT
    batch_id,
    count(DISTINCT seq) AS row_count,
    count(*) - row_count AS copies,
    row_count <= 1000 AS accepted
FROM hire_batches
GROUP BY batch_id
