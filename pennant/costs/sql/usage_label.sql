-- Spend per service and usage type, null as empty, under one label.
SELECT concat(replace(replace(service, '\', '\\'), '|', '\|'), '|', usage_type) AS label,
       coalesce(service, '') AS service, coalesce(usage_type, '') AS usage_type,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM billing_lines GROUP BY ALL
