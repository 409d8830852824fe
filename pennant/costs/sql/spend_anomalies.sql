-- Days far above the app's previous 28, each of which is looked up on its own.
WITH daily AS (
    SELECT app, usage_date, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM billing_lines WHERE usage_date IS NOT NULL AND regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
    GROUP BY ALL
),
judged AS (
    SELECT *, usage_date - unnest(range(1, 29))::INT AS earlier
    FROM (FROM daily QUALIFY usage_date - min(usage_date) OVER (PARTITION BY app) >= 28)
)
SELECT j.app, j.usage_date, j.amount,
       avg(coalesce(d.amount, 0)) AS baseline, stddev_pop(coalesce(d.amount, 0)) AS deviation
FROM judged j LEFT JOIN daily d ON d.app = j.app AND d.usage_date = j.earlier
GROUP BY j.app, j.usage_date, j.amount
HAVING j.amount - baseline > 3 * deviation AND 28 * (j.amount - 20) > sum(coalesce(d.amount, 0))
