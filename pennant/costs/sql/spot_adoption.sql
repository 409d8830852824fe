-- On-demand and spot compute per month, environment and node type.
SELECT date_trunc('month', usage_date)::DATE AS usage_month,
       CASE WHEN regexp_matches(coalesce(env, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN env END AS env,
       substr(usage_type, strpos(usage_type, ':') + 1) AS node_type,
       coalesce(sum(amount) FILTER (usage_type LIKE 'OnDemand:%'), 0)::DECIMAL(28, 2) AS on_demand_amount,
       coalesce(sum(amount) FILTER (usage_type LIKE 'Spot:%'), 0)::DECIMAL(28, 2) AS spot_amount,
       spot_amount::DOUBLE / nullif(spot_amount + on_demand_amount, 0) AS spot_share,
       0.6 * on_demand_amount::DOUBLE AS open_saving
FROM billing_lines
WHERE usage_date IS NOT NULL AND service = 'Compute' AND (usage_type LIKE 'OnDemand:%' OR usage_type LIKE 'Spot:%')
GROUP BY 1, 2, 3
