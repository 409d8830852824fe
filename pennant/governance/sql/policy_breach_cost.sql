-- The clusters that break each rule, with their node time and cost.
SELECT field, kind, count(*) AS n_clusters, sum(node_seconds) / 3600 AS node_hours, sum(c.cost) AS cost
FROM {{governance/policy_audit}} JOIN {{governance/cluster_cost_attribution}} c USING (cluster_id)
GROUP BY field, kind
