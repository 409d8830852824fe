-- Each delivered file's header against the declared one.
WITH declared AS (
    SELECT dataset, names FROM {{sources/declared_columns}}
    UNION ALL SELECT 'Billing', ['date', 'service', 'usage_type', 'amount', 'App', 'Env', 'Owner', 'CostCenter']
),
found AS (FROM {{sources/delivered_fields}} JOIN declared USING (dataset) WHERE line_no = 1)
SELECT file_id, dataset,
       CASE WHEN f = names THEN 'same'
            WHEN regexp_full_match(line, '[[:ascii:]]*') AND [lower(x) FOR x IN f] = [lower(x) FOR x IN names]
                THEN 'case_only'
            WHEN list_sort(f) = list_sort(names) THEN 'reordered'
            ELSE 'changed' END AS status,
       coalesce(array_to_string([x FOR x IN names IF x NOT IN f], ','), '') AS missing_columns,
       coalesce(array_to_string([x FOR x IN f IF x NOT IN names], ','), '') AS extra_columns,
       (SELECT count(*) FROM landing_lines
        WHERE file_id = found.file_id AND dataset = found.dataset
          AND line_no <> 1 AND NOT regexp_full_match(line, '[ \t]*')) AS n_records
FROM found
