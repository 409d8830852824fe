-- Spend per service and usage type, largest first.
SELECT service, usage_type, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount FROM billing_lines GROUP BY ALL
ORDER BY amount DESC, service NULLS FIRST, usage_type NULLS FIRST
