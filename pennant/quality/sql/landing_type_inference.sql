-- The narrowest type that all values of each delivered column fit.
WITH cells AS (
    SELECT dataset, names[i] AS column_name, types[i] AS initial, nullif(f[i], '') AS v,
           try_cast(regexp_extract(v, '^[+-]?\d+$') AS INT) IS NOT NULL AS is_int,
           try_cast(regexp_extract(v, '^[+-]?\d+$') AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_double
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM {{sources/declared_columns}})
    LEFT JOIN {{sources/delivered_records}} USING (dataset)
)
SELECT dataset, column_name,
       CASE initial WHEN 'i' THEN 'int' WHEN 'd' THEN 'double' ELSE 'string' END AS declared_type,
       CASE count(v) WHEN 0 THEN 'string' WHEN count_if(is_int) THEN 'int' WHEN count_if(is_bigint) THEN 'bigint'
                     WHEN count_if(is_double) THEN 'double' ELSE 'string' END AS inferred_type,
       count(v) AS n_values,
       count(v) FILTER (initial = 'i' AND NOT is_int OR initial = 'd' AND NOT is_double) AS n_unfit
FROM cells GROUP BY dataset, column_name, initial
