-- Spend per cost category. A percent is the exact ratio n / d, with ties going to the even neighbour.
WITH sums AS (
    SELECT CASE WHEN service = 'Compute' AND usage_type LIKE 'OnDemand:%' THEN 'on_demand_compute'
                WHEN service = 'Compute' AND usage_type LIKE 'Spot:%' THEN 'spot_compute'
                WHEN service = 'BlockStore' THEN 'block_storage'
                WHEN service = 'ObjectStore' THEN 'object_storage'
                WHEN service = 'Monitoring' THEN 'monitoring'
                WHEN service IN ('Functions', 'Keys') THEN 'functions_and_keys'
                ELSE 'other' END AS category,
           count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM billing_lines GROUP BY ALL
)
SELECT category, n_lines, amount,
       (SELECT sign(amount) * sign(total) * (n // d + (2 * (n % d) > d OR 2 * (n % d) = d AND n // d % 2 = 1)::INT)
        FROM (SELECT abs(amount * 100)::HUGEINT * 1000 AS n, nullif(abs(total * 100)::HUGEINT, 0) AS d)) / 10 AS pct
FROM (SELECT *, sum(amount) OVER () AS total FROM sums)
