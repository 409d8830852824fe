-- Both alerts on every day of every app-month, under three budgets.
WITH lines AS (
    SELECT app, last_day(usage_date) AS month_end, coalesce(amount, 0) AS amount, exported_at::DATE AS known_on
    FROM billing_lines WHERE usage_date IS NOT NULL AND regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
),
days AS (
    SELECT app, month_end, days_left, sum(amount) AS total,
           coalesce(sum(amount) FILTER (known_on <= month_end - days_left::INT), 0) AS known
    FROM lines, range(31) r(days_left) WHERE days_left < day(month_end) GROUP BY ALL
),
trials AS (FROM (VALUES (250), (500), (1000)) b(budget), (VALUES ('actual'), ('forecast')) a(alert)),
cases AS (
    SELECT budget, alert, total > budget AS overran,
           max(days_left) FILTER (
               if(alert = 'actual', known > 0.8 * budget, known * day(month_end) > budget * (day(month_end) - days_left))
           ) AS days_left
    FROM days, trials GROUP BY budget, alert, app, month_end, total
)
SELECT budget::DECIMAL(18, 2) AS budget, alert,
       count(days_left) FILTER (overran) AS caught,
       count(*) FILTER (overran AND days_left IS NULL) AS missed,
       count(days_left) FILTER (NOT overran) AS false_alarms,
       count(*) FILTER (NOT overran AND days_left IS NULL) AS quiet,
       avg(days_left) FILTER (overran) AS mean_days_left
FROM trials LEFT JOIN cases USING (budget, alert) GROUP BY ALL
