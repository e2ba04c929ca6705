WITH above AS (
    SELECT
        hire_year,
        department_id AS id,
        department,
        count(*) AS hired,
        avg(count(*)) OVER (PARTITION BY hire_year) AS mean_hired
    FROM (${named_hires})
    GROUP BY hire_year, department_id, department
    QUALIFY hired > mean_hired
),
starts AS (
    SELECT a.id, a.hire_year
    FROM above a ANTI JOIN above b ON a.id = b.id AND a.hire_year = b.hire_year + 1
)
SELECT a.*, (a.hire_year - s.hire_year + 1)::BIGINT AS streak
FROM above a ASOF JOIN starts s ON a.id = s.id AND a.hire_year >= s.hire_year
