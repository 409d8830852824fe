-- Spend per usage type, the total, tag coverage and rejected lines. Percents are exact ratios n / d, with ties
-- going to the even neighbour.
WITH counted AS (SELECT * FROM billing_lines WHERE amount IS NOT NULL),
parts AS (
    SELECT 'driver' AS section, coalesce(service, '') AS label, coalesce(usage_type, '') AS usage_type,
           sum(amount) AS amount, count(*) AS n_lines, (SELECT sum(amount) FROM counted) AS total
    FROM counted GROUP BY 2, 3
    UNION ALL BY NAME
    SELECT 'total' AS section, coalesce(sum(amount), 0) AS amount, count(*) AS n_lines FROM counted
    UNION ALL BY NAME
    SELECT 'rejected' AS section, count(*) AS n_lines FROM billing_lines WHERE amount IS NULL
    UNION ALL BY NAME
    SELECT 'tag' AS section, unnest(['App', 'Env', 'Owner', 'CostCenter']) AS label, count(*) AS n_all,
           unnest([count(*) FILTER (regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')),
                   count(*) FILTER (regexp_matches(coalesce(env, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')),
                   count(*) FILTER (regexp_matches(coalesce(owner, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')),
                   count(*) FILTER (regexp_matches(coalesce(costcenter, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]'))]) AS n_lines
    FROM counted
)
SELECT section, label, usage_type, amount::DECIMAL(28, 2) AS amount, n_lines, coalesce(
    (SELECT sign(amount) * sign(total) * (n // d + (2 * (n % d) > d OR 2 * (n % d) = d AND n // d % 2 = 1)::INT)
     FROM (SELECT abs(amount * 100)::HUGEINT * 1000 AS n, nullif(abs(total * 100)::HUGEINT, 0) AS d)) / 10,
    (SELECT sign(n_lines) * sign(n_all) * (n // d + (2 * (n % d) > d OR 2 * (n % d) = d AND n // d % 2 = 1)::INT)
     FROM (SELECT abs(n_lines * 100)::HUGEINT * 100 AS n, nullif(abs(n_all * 100)::HUGEINT, 0) AS d))
)::DOUBLE AS pct
FROM parts
