-- Monthly spend by cost center, owner and app, with subtotals.
WITH lines AS (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, amount,
           CASE WHEN regexp_matches(coalesce(costcenter, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN costcenter END
               AS costcenter,
           CASE WHEN regexp_matches(coalesce(owner, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN owner END AS owner,
           CASE WHEN regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN app END AS app
    FROM billing_lines
)
SELECT (4 - grouping(usage_month) - grouping(costcenter) - grouping(owner) - grouping(app))::INT AS depth,
       usage_month, costcenter, owner, app, count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS credits
FROM lines GROUP BY ROLLUP (usage_month, costcenter, owner, app) HAVING n_lines > 0
