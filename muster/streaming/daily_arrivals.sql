SELECT
    received_at::DATE AS received_date,
    count(*) AS row_count,
    count(*) FILTER (NOT complete) AS incomplete,
    count(*) FILTER (complete AND hire_datetime < received_at - INTERVAL 30 DAYS) AS backdated,
    count(*) FILTER (complete AND hire_datetime > received_at) AS postdated
FROM (SELECT DISTINCT *, ${row_is_complete} AS complete FROM hire_batches)
GROUP BY ALL
