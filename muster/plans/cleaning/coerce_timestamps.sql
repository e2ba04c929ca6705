WITH parts AS (
    SELECT row_no, unnest(regexp_extract(
        coalesce(datetime, ''),
        '^[ \t]*(\d{4}-\d\d?-\d\d?)(?:[Tt ]((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)'
            || '(?:\.(\d+))?(?:[Zz]|[+-]\d\d:\d\d)?)?[ \t]*$',
        ['calendar', 'clock', 'fraction']))
    FROM staged_hires
)
SELECT
    row_no,
    CASE WHEN calendar NOT LIKE '0000%' THEN
        try_strptime(calendar || ' ' || if(clock = '', '0:0:0', clock), '%Y-%m-%d %H:%M:%S')
        + to_microseconds(rpad(fraction, 6, '0')::BIGINT)
    END AS hire_datetime,
    year(hire_datetime)::INT AS hire_year,
    quarter(hire_datetime)::INT AS hire_quarter,
    month(hire_datetime)::INT AS hire_month
FROM parts
