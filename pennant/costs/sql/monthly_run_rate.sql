-- Average spend per billed month.
WITH sums AS (
    SELECT service, usage_type, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           (SELECT count(DISTINCT date_trunc('month', usage_date)) FROM billing_lines) AS n_months
    FROM billing_lines WHERE usage_date IS NOT NULL GROUP BY service, usage_type
)
SELECT *, amount::DOUBLE / n_months AS monthly_rate, 12 * monthly_rate AS yearly_rate FROM sums
