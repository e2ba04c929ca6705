SELECT
    row_no,
    id,
    name,
    strftime(${cell_as_strict_time}, '%Y-%m-%d %H:%M:%S') AS datetime,
    department_id,
    job_id
FROM (SELECT *, trim(datetime, ' ,') AS cell FROM staged_hires)
