-- The clock reading in `cell` if it has the layout YYYY-MM-DDTHH:MM:SSZ, or null.
CASE
    WHEN cell NOT LIKE '0000%' AND regexp_full_match(
        cell, '\d{4}-\d\d?-[ \d]?\d[Tt]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d[Zz]')
    THEN try_strptime(upper(replace(cell, ' ', '')), '%Y-%m-%dT%H:%M:%SZ')
END
