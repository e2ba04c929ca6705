-- `name` in lower case with single inner spaces. DuckDB maps each letter by itself, so the dotted
-- capital I and a sigma at the end of a word are mapped first.
trim(regexp_replace(
    lower(regexp_replace(replace(name, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
    '[ \t]+', ' ', 'g'), ' ')
