SELECT hire_year, department, job, ${quarter_counts}
FROM (${named_hires})
WHERE job IS NOT NULL
GROUP BY ALL
