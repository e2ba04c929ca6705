WITH dated AS (
    SELECT department_id, id, hire_year * 4 + quarter(hire_datetime) - 1 AS q FROM (${named_hires})
),
calendar AS (
    SELECT department_id, unnest(generate_series(min(q), max(q))) AS q
    FROM dated
    GROUP BY department_id
),
counts AS (
    SELECT department_id, q, count(id) AS hired
    FROM calendar LEFT JOIN dated USING (department_id, q)
    GROUP BY ALL
)
SELECT
    department_id,
    (q // 4)::INT AS hire_year,
    (q % 4 + 1)::INT AS hire_quarter,
    hired,
    (sum(hired) OVER w)::BIGINT AS running_total,
    (hired - lag(hired, 1) OVER w) / nullif(lag(hired, 1) OVER w, 0) AS quarter_growth,
    (hired - lag(hired, 4) OVER w) / nullif(lag(hired, 4) OVER w, 0) AS year_growth
FROM counts
WINDOW w AS (PARTITION BY department_id ORDER BY q)
