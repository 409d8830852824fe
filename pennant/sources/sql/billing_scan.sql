-- Every delivered billing record, bound by its own file's header.
WITH named AS (
    SELECT r.file_id,
           [nullif(r.f[len(header.f) + 1 - list_position(list_reverse(header.f), name)], '')
            FOR name IN ['date', 'service', 'usage_type', 'amount', 'App', 'Env', 'Owner', 'CostCenter']] AS v
    FROM {{sources/delivered_records}} r
    LEFT JOIN {{sources/delivered_fields}} header
        ON header.file_id = r.file_id AND header.dataset = r.dataset AND header.line_no = 1
    WHERE r.dataset = 'Billing'
)
SELECT file_id,
       if(v[1] >= '0001', try_cast(regexp_extract(v[1], '^\d{4}-\d\d-\d\d$') AS DATE), NULL) AS usage_date,
       v[2] AS service, v[3] AS usage_type,
       try_cast(regexp_extract(v[4], '^[+-]?\d{1,16}(\.\d\d?)?$') AS DECIMAL(18, 2)) AS amount,
       v[5] AS app, v[6] AS env, v[7] AS owner, v[8] AS costcenter
FROM named
