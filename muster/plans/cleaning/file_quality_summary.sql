SELECT
    file_id,
    count(*) AS row_count,
    count(*) FILTER (outcome = 'empty') AS empty,
    count(*) FILTER (outcome = 'bad_datetime') AS bad_datetime,
    count(*) FILTER (outcome = 'bad_id') AS bad_id,
    count(*) FILTER (outcome = 'bad_department_id') AS bad_department_id,
    count(*) FILTER (outcome = 'bad_job_id') AS bad_job_id,
    count(*) FILTER (outcome = 'accepted') - count(DISTINCT id) FILTER (outcome = 'accepted')
        AS superseded,
    count(DISTINCT id) FILTER (outcome = 'accepted') AS kept,
    count(*) FILTER (outcome LIKE 'bad%') / nullif(count(*) FILTER (NOT is_empty), 0) AS reject_rate
FROM (${typed_staged_hires})
GROUP BY file_id
