-- Every delivered line with its unquoted fields, `f`.
SELECT *, [if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
           FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
FROM landing_lines
