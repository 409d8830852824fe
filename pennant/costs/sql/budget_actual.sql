-- Each app's months against 80% of a budget of 500.
WITH daily AS (
    SELECT app, usage_date, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM billing_lines WHERE usage_date IS NOT NULL AND regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
    GROUP BY ALL
),
running AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS usage_month,
           (sum(amount) OVER (PARTITION BY app, usage_month ORDER BY usage_date))::DECIMAL(28, 2) AS month_to_date
    FROM daily
)
SELECT app, usage_month, sum(amount)::DECIMAL(28, 2) AS actual, actual > 400 AS alert,
       min(usage_date) FILTER (month_to_date > 400) AS first_date
FROM running GROUP BY app, usage_month
