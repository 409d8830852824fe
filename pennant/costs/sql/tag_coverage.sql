-- The percent of lines that carry each tag.
WITH tags AS (
    SELECT *, regexp_matches(coalesce(value, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') AS tagged
    FROM (SELECT *, unnest(['App', 'Env', 'Owner', 'CostCenter']) AS tag, unnest([app, env, owner, costcenter]) AS value
          FROM billing_lines)
)
SELECT tag, count(*) FILTER (tagged) AS present, count(tagged) AS total,
       round_even(100 * present / nullif(total, 0), 0)::INT AS pct
FROM (VALUES ('App'), ('Env'), ('Owner'), ('CostCenter')) names(tag) LEFT JOIN tags USING (tag) GROUP BY tag
