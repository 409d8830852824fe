-- The first export at which each app's month stood above 400.
WITH running AS (
    SELECT app, date_trunc('month', usage_date)::DATE AS usage_month, exported_at,
           sum(amount) OVER (PARTITION BY app, usage_month ORDER BY exported_at) AS so_far
    FROM billing_lines WHERE usage_date IS NOT NULL AND regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
)
SELECT app, usage_month, min(exported_at) AS alerted_at, arg_min(so_far, exported_at)::DECIMAL(28, 2) AS amount_at_alert
FROM running WHERE so_far > 400 GROUP BY ALL
