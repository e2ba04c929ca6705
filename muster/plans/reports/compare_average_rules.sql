WITH counts AS (
    SELECT d.id, d.department, count(h.id) AS hired, count(job) AS hired_known_job
    FROM departments d
    LEFT JOIN (${named_hires}) h ON h.department_id = d.id AND hire_year = 2021
    GROUP BY ALL
)
SELECT
    *,
    coalesce(hired > avg(nullif(hired, 0)) OVER (), false) AS above_served,
    coalesce(hired_known_job > avg(nullif(hired_known_job, 0)) OVER (), false) AS above_offline,
    hired > avg(hired) OVER () AS above_documented,
    above_served = above_offline AND above_served = above_documented AS agree
FROM counts
