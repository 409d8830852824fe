-- Every delivered salary record, with its text if it is damaged.
SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS INT) AS yearid,
       nullif(f[2], '') AS teamid,
       nullif(f[3], '') AS lgid,
       nullif(f[4], '') AS playerid,
       if(regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(f[5] AS DOUBLE), NULL) AS salary,
       if(len(f) <> 5 OR f[1] <> '' AND yearid IS NULL OR f[5] <> '' AND salary IS NULL, line, NULL) AS corrupt_line
FROM {{sources/delivered_records}} WHERE dataset = 'Salaries'
