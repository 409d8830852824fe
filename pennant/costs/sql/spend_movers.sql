-- The ten app and service pairs that moved most in each month.
WITH monthly AS (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, service, coalesce(sum(amount), 0) AS spent,
           CASE WHEN regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN app END AS app
    FROM billing_lines WHERE usage_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(usage_month) + INTERVAL 1 MONTH, max(usage_month), INTERVAL 1 MONTH)) AS m
    FROM monthly
),
compared AS (
    SELECT m::DATE AS month, app, service,
           coalesce(sum(spent) FILTER (usage_month < m), 0)::DECIMAL(28, 2) AS previous_amount,
           coalesce(sum(spent) FILTER (usage_month = m), 0)::DECIMAL(28, 2) AS amount,
           (amount - previous_amount)::DECIMAL(28, 2) AS difference
    FROM months JOIN monthly ON usage_month BETWEEN m - INTERVAL 1 MONTH AND m GROUP BY m, app, service
)
SELECT month AS usage_month, (row_number() OVER by_size)::INT AS mover_rank, * EXCLUDE (month)
FROM compared WHERE difference <> 0
WINDOW by_size AS (PARTITION BY month ORDER BY abs(difference) DESC, app NULLS FIRST, service NULLS FIRST)
QUALIFY mover_rank <= 10
