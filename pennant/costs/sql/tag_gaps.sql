-- Lines and spend that lack each tag, per service and environment.
WITH tags AS (
    SELECT *, regexp_matches(coalesce(value, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') AS tagged
    FROM (SELECT *, unnest(['App', 'Env', 'Owner', 'CostCenter']) AS tag, unnest([app, env, owner, costcenter]) AS value
          FROM billing_lines)
)
SELECT tag, service, CASE WHEN regexp_matches(coalesce(env, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN env END AS env,
       count(*) FILTER (NOT tagged) AS n_lines, coalesce(sum(amount) FILTER (NOT tagged), 0)::DECIMAL(28, 2) AS amount,
       count(*) AS group_lines
FROM tags GROUP BY 1, 2, 3 HAVING n_lines > 0
