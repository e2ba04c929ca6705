WITH RECURSIVE hires AS (SELECT * FROM (${enrich_hires}) WHERE year(hire_datetime) = 2021),
pairs AS (
    SELECT department_id, job_id, count(*) AS observed
    FROM hires
    WHERE department IS NOT NULL AND job IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT
        *,
        (SELECT count(*) FROM hires WHERE department_id = p.department_id AND job IS NULL) AS d,
        (SELECT count(*) FROM hires WHERE job_id = p.job_id AND department IS NULL) AS j,
        observed::DOUBLE AS estimated,
        0 AS step
    FROM pairs p
    UNION ALL
    SELECT
        department_id, job_id, observed, d, j,
        observed
            + d * estimated / sum(estimated) OVER (PARTITION BY department_id)
            + j * estimated / sum(estimated) OVER (PARTITION BY job_id),
        step + 1
    FROM steps
    WHERE step < 20
)
SELECT department_id, job_id, observed, estimated FROM steps WHERE step = 20
