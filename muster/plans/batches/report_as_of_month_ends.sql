WITH months AS (
    SELECT DISTINCT date_trunc('month', received_at)::DATE AS as_of_month FROM hire_batches
),
states AS (
    SELECT as_of_month, department_id, hire_datetime
    FROM months
    JOIN (${hire_versions}) ON seq IS NULL OR date_trunc('month', received_at) <= as_of_month
    QUALIFY seq IS NOT DISTINCT FROM max(seq) OVER (PARTITION BY as_of_month, id)
)
SELECT
    as_of_month,
    id,
    department,
    count(*) AS hired,
    count(*) > avg(count(*)) OVER (PARTITION BY as_of_month) AS above_average
FROM states JOIN departments ON id = department_id
WHERE year(hire_datetime) = 2021
GROUP BY as_of_month, id, department
