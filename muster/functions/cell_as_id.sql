-- The number in `cell`, cut toward zero, or null. `point` counts the digits before the point.
[
    CASE
        WHEN n.digits = '' OR n.point <= 0 THEN 0
        WHEN n.point <= 19 THEN try_cast(n.sign || rpad(n.digits, n.point::INT, '0') AS BIGINT)
    END
    FOR n IN [
        {
            'sign': p.sign,
            'digits': ltrim(p.whole || p.part, '0'),
            'point': length(ltrim(p.whole || p.part, '0')) - length(p.part)
                + coalesce(try_cast(p.power AS DOUBLE), 0)
        }
        FOR p IN [regexp_extract(
            trim(cell, ' '),
            '([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)',
            ['sign', 'whole', 'part', 'power'])]
        IF regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    ]
][1]
