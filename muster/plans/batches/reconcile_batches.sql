WITH classified AS (
    SELECT batch_id, CASE
        WHEN NOT complete THEN 'incomplete'
        WHEN h.id IS NULL THEN 'missing'
        WHEN b.name = h.name AND b.hire_datetime = h.hire_datetime
            AND b.department_id = h.department_id AND b.job_id IS NOT DISTINCT FROM h.job_id
            THEN 'matched'
        ELSE 'different'
    END AS state
    FROM (SELECT DISTINCT *, ${row_is_complete} AS complete FROM hire_batches) b
    LEFT JOIN hired_employees h ON h.id = b.id
)
SELECT
    batch_id,
    count(*) AS sent,
    count(*) FILTER (state = 'incomplete') AS incomplete,
    count(*) FILTER (state = 'missing') AS missing,
    count(*) FILTER (state = 'matched') AS matched,
    count(*) FILTER (state = 'different') AS different
FROM classified
GROUP BY batch_id
