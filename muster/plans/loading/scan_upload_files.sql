SELECT
    upload_id,
    record_no,
    cells[1] AS id,
    cells[2] AS name,
    cells[3] AS datetime,
    cells[4] AS department_id,
    cells[5] AS job_id
FROM (${upload_records})
WHERE table_name = 'hired_employees'
