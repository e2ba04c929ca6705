WITH changes AS (
    SELECT year(hire_datetime) AS now, year(old_hire_datetime) AS was FROM (${upsert_change_feed})
),
entries (hire_year, kind) AS (
    SELECT year(hire_datetime), 'before' FROM hired_employees
    UNION ALL SELECT year(hire_datetime), 'after' FROM (${upsert_hire_batches})
    UNION ALL SELECT now, 'inserted' FROM changes WHERE was IS NULL
    UNION ALL SELECT now, 'updated' FROM changes WHERE now = was
    UNION ALL SELECT now, 'in' FROM changes WHERE now <> was
    UNION ALL SELECT was, 'out' FROM changes WHERE now <> was
)
SELECT
    hire_year::INT AS hire_year,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'after') AS rows_after,
    count(*) FILTER (kind = 'inserted') AS inserted,
    count(*) FILTER (kind = 'in') AS moved_in,
    count(*) FILTER (kind = 'out') AS moved_out,
    count(*) FILTER (kind = 'updated') AS updated,
    bool_or(kind NOT IN ('before', 'after')) AS rewritten
FROM entries
GROUP BY ALL
