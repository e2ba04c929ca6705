WITH trimmed AS (
    SELECT if(${cell_is_missing}, '', trim(cell, ' ,')) AS cell
    FROM (SELECT datetime AS cell FROM staged_hires)
)
SELECT cell AS value, count(*) AS row_count, ${cell_as_strict_time} IS NOT NULL AS is_strict
FROM trimmed
GROUP BY cell
