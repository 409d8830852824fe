-- Delivered lines with a wrong number of fields or an unreadable number.
WITH judged AS (
    SELECT *, [names[i] FOR i IN range(1, len(names) + 1) IF f[i] <> '' AND CASE types[i]
                   WHEN 'i' THEN try_cast(regexp_extract(f[i], '^[+-]?\d+$') AS INT) IS NULL
                   WHEN 'd' THEN NOT regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               END][1] AS bad_column
    FROM {{sources/delivered_records}} JOIN {{sources/declared_columns}} USING (dataset)
)
SELECT file_id, line_no, dataset, line, len(f)::INT AS n_fields,
       CASE WHEN len(f) < len(names) THEN 'too_few_fields' WHEN len(f) > len(names) THEN 'too_many_fields'
            ELSE 'bad_value' END AS reason,
       bad_column
FROM judged WHERE len(f) <> len(names) OR bad_column IS NOT NULL
