-- Each delivered baseball record with its year, and whether it has its required keys.
SELECT dataset, file_id,
       CASE dataset WHEN 'Batting' THEN f[2] WHEN 'Salaries' THEN f[1] WHEN 'CollegePlaying' THEN f[3] END AS y,
       try_cast(regexp_extract(y, '^[+-]?\d+$') AS INT) AS yearid,
       coalesce(CASE dataset WHEN 'Batting' THEN f[1] <> '' AND yearid IS NOT NULL AND f[4] <> ''
                             WHEN 'Salaries' THEN yearid IS NOT NULL AND f[2] <> '' AND f[4] <> ''
                             WHEN 'CollegePlaying' THEN f[1] <> '' AND f[2] <> ''
                             ELSE f[1] <> '' END, FALSE) AS passes
FROM {{sources/delivered_records}} JOIN {{sources/declared_columns}} USING (dataset)
