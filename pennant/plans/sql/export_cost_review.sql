-- The delivered billing records with an amount and a date, by the default rules.
WITH counted AS (
    SELECT amount, date_trunc('month', usage_date) AS month,
           CASE WHEN service = 'Compute' AND usage_type ^@ 'OnDemand:' THEN 'on_demand_compute'
                WHEN service = 'Compute' AND usage_type ^@ 'Spot:' THEN 'spot_compute'
                WHEN service = 'BlockStore' THEN 'block_storage'
                WHEN service = 'ObjectStore' THEN 'object_storage'
                WHEN service = 'Monitoring' THEN 'monitoring'
                WHEN service IN ('Functions', 'Keys') THEN 'functions_and_keys' ELSE 'other' END AS category,
           CASE WHEN category = 'on_demand_compute' THEN 0.6
                WHEN service = 'ObjectStore' AND usage_type ^@ 'Stored:' THEN 0.4 ELSE 0 END AS rate
    FROM {{sources/billing_scan}} WHERE amount IS NOT NULL AND usage_date IS NOT NULL
),
whole AS (SELECT sum(amount)::DOUBLE AS total, count(DISTINCT month) AS n_months FROM counted)
SELECT category, count(*) AS n_lines, sum(amount)::DECIMAL(28, 2) AS amount,
       100 * sum(amount)::DOUBLE / nullif(total, 0) AS pct,
       sum(amount)::DOUBLE / n_months AS monthly_rate,
       12 * sum(amount::DECIMAL(28, 2) * rate)::DOUBLE / n_months AS yearly_saving
FROM counted, whole GROUP BY category, total, n_months
