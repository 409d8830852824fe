-- The sum of all billing lines.
SELECT coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total FROM billing_lines
