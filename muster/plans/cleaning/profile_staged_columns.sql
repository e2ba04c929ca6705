WITH counted AS (
    SELECT column_name, cell, ${cell_is_missing} AS gap, count(*) AS cells
    FROM staged_hires
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, name, datetime, department_id, job_id))
    GROUP BY column_name, cell
),
typed AS (SELECT *, ${cell_as_id} AS as_id, ${cell_as_strict_time} AS as_time FROM counted)
SELECT
    column_name,
    coalesce(sum(cells) FILTER (gap), 0)::BIGINT AS missing,
    count(*) FILTER (NOT gap) AS distinct_values,
    coalesce(sum(cells) FILTER (as_id IS NOT NULL), 0)::BIGINT AS valid_ids,
    coalesce(sum(cells) FILTER (as_time IS NOT NULL), 0)::BIGINT AS strict_times,
    (max(length(cell)) FILTER (NOT gap))::INT AS max_length,
    first(cell ORDER BY cells DESC, cell) FILTER (NOT gap) AS top_value,
    coalesce(max(cells) FILTER (NOT gap), 0) AS top_count
FROM unnest(['id', 'name', 'datetime', 'department_id', 'job_id']) AS wanted (column_name)
LEFT JOIN typed USING (column_name)
GROUP BY column_name
