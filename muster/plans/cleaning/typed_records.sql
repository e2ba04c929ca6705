-- The rows of `records`, whose list of `cells` is read as a hire. Of a department or job record,
-- only is_empty, id and name mean anything.
SELECT
    *,
    list_bool_and(gaps) AS is_empty,
    ids[1] AS id,
    if(coalesce(gaps[2], true), '', cells[2]) AS name,
    ids[4] AS department_id,
    ids[5] AS job_id,
    CASE
        WHEN is_empty THEN 'empty'
        WHEN hire_datetime IS NULL THEN 'bad_datetime'
        WHEN id IS NULL THEN 'bad_id'
        WHEN department_id IS NULL THEN 'bad_department_id'
        WHEN job_id IS NULL THEN 'bad_job_id'
        ELSE 'accepted'
    END AS outcome
FROM (
    SELECT
        *,
        [${cell_is_missing} FOR cell IN cells] AS gaps,
        [${cell_as_id} FOR cell IN cells] AS ids,
        [${cell_as_strict_time} FOR cell IN cells][3] AS hire_datetime
    FROM records
)
