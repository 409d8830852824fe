-- App-months with lines exported from the 4th of the next month on.
WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS usage_month,
           exported_at >= usage_month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS late
    FROM billing_lines WHERE usage_date IS NOT NULL AND regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
)
SELECT app, usage_month, coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS closed_amount,
       count(*) FILTER (late) AS late_lines, max(exported_at) FILTER (late) AS last_exported_at,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS final_amount,
       (closed_amount > 400) <> (final_amount > 400) AS alert_changed
FROM lines GROUP BY app, usage_month HAVING late_lines > 0
