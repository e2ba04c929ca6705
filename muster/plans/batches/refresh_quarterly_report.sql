SELECT
    department,
    job,
    coalesce(a.Q1, 0) AS Q1,
    coalesce(a.Q2, 0) AS Q2,
    coalesce(a.Q3, 0) AS Q3,
    coalesce(a.Q4, 0) AS Q4,
    CASE
        WHEN b.Q1 IS NULL THEN 'added'
        WHEN a.Q1 IS NULL THEN 'removed'
        WHEN [a.Q1, a.Q2, a.Q3, a.Q4] = [b.Q1, b.Q2, b.Q3, b.Q4] THEN 'same'
        ELSE 'changed'
    END AS status
FROM (${quarterly_hires}) b FULL JOIN (${merged_quarterly_hires}) a USING (department, job)
