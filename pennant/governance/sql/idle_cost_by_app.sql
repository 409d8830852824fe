-- Each cluster's cost, shared out by its idle and avoidable time, summed per app.
SELECT tag_app, count(*) AS n_clusters, count(*) FILTER (life_seconds > 0 AND busy_seconds = 0) AS n_never_used,
       sum(c.cost) AS cost,
       coalesce(sum(c.cost * idle_seconds / nullif(life_seconds, 0)), 0) AS idle_cost,
       coalesce(sum(c.cost * avoidable_seconds / nullif(life_seconds, 0)), 0) AS avoidable_cost
FROM {{governance/cluster_cost_attribution}} c JOIN {{governance/cluster_idle_time}} USING (cluster_id)
GROUP BY tag_app
