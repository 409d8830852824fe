-- Machine by machine. As the last one released is the first one taken, the nth machine in use is always the same one.
WITH clusters AS (
    SELECT instance_pool_id, cluster_id, greatest(num_workers::BIGINT, 0) + 1 AS nodes, launched_at,
           least(terminated_at, TIMESTAMP '2025-07-01') AS ended_at
    FROM cluster_launches WHERE instance_pool_id IS NOT NULL AND ended_at > launched_at
),
events AS (
    SELECT *, row_number() OVER in_order AS place, sum(change) OVER in_order AS level
    FROM (SELECT *, unnest([launched_at, ended_at]) AS moment, unnest([nodes, -nodes]) AS change FROM clusters)
    WINDOW in_order AS (PARTITION BY instance_pool_id ORDER BY moment, change, cluster_id)
),
-- Machines between two levels that occur share their whole history.
bands AS (
    SELECT instance_pool_id, level AS top, level - lag(level) OVER (PARTITION BY instance_pool_id ORDER BY level) AS size
    FROM (SELECT DISTINCT instance_pool_id, level FROM events)
),
histories AS (
    SELECT instance_pool_id, cluster_id, size, change,
           epoch(moment - lag(moment) OVER own) AS since,
           epoch(coalesce(lead(moment) OVER own, TIMESTAMP '2025-07-01') - moment) AS until
    FROM events JOIN bands USING (instance_pool_id)
    WHERE top > least(level, level - change) AND top <= greatest(level, level - change)
    WINDOW own AS (PARTITION BY instance_pool_id, top ORDER BY place)
)
SELECT instance_pool_id, count(DISTINCT cluster_id) AS n_clusters,
       coalesce(sum(size) FILTER (change > 0 AND since <= 600), 0)::BIGINT AS warm_nodes,
       (sum(size) FILTER (change > 0 AND coalesce(since > 600, TRUE)))::BIGINT AS cold_nodes,
       sum(size * least(until, 600)) FILTER (change < 0) AS idle_seconds
FROM histories GROUP BY ALL
