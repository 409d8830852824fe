-- Lines and spend that carry each tag, per month.
WITH tags AS (
    SELECT *, regexp_matches(coalesce(value, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') AS tagged
    FROM (SELECT *, unnest(['App', 'Env', 'Owner', 'CostCenter']) AS tag, unnest([app, env, owner, costcenter]) AS value
          FROM billing_lines)
)
SELECT date_trunc('month', usage_date)::DATE AS usage_month, tag,
       count(*) FILTER (tagged) AS tagged_lines, count(*) AS total_lines,
       round_even(100 * tagged_lines / total_lines, 0)::INT AS pct,
       coalesce(sum(amount) FILTER (tagged), 0)::DECIMAL(28, 2) AS tagged_amount,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM tags GROUP BY usage_month, tag
