SELECT * EXCLUDE (hire_year)
FROM (${quarterly_hires_all_years})
WHERE hire_year = 2021
ORDER BY department, job
