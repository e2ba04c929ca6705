SELECT
    year(hire_datetime)::INT AS hire_year,
    count(*) AS hires,
    count(*) FILTER (department IS NULL) AS unknown_department,
    count(department) FILTER (job_id IS NULL) AS no_job,
    count(department) FILTER (job_id IS NOT NULL AND job IS NULL) AS unknown_job,
    count(department) FILTER (job IS NOT NULL) AS reported
FROM (${enrich_hires})
GROUP BY ALL
