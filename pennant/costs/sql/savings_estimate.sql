-- The saving of each lever in an average billed month.
WITH bases AS (
    SELECT greatest(count(DISTINCT date_trunc('month', usage_date)), 1) AS n,
           coalesce(sum(amount) FILTER (service = 'Compute' AND usage_type LIKE 'OnDemand:%'), 0)::DOUBLE / n
               AS compute,
           coalesce(sum(amount) FILTER (service = 'ObjectStore' AND usage_type LIKE 'Stored:%'), 0)::DOUBLE / n AS kept
    FROM billing_lines WHERE usage_date IS NOT NULL
),
levers(lever, monthly_base, monthly_saving) AS (
    SELECT 'spot', compute, 0.6 * compute FROM bases
    UNION ALL SELECT 'storage', kept, 0.4 * kept FROM bases
    UNION ALL SELECT 'idle', NULL, 100
)
SELECT *, 12 * monthly_saving AS yearly_saving
FROM (FROM levers UNION ALL SELECT 'total', NULL, sum(monthly_saving) FROM levers)
