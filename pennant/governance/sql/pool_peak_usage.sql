-- Daily peaks per pool, counting the nodes afresh at every launch, end and midnight.
WITH lives AS (
    SELECT *, greatest(num_workers, 0) + 1::BIGINT AS nodes,
           greatest(launched_at, least(terminated_at, TIMESTAMP '2025-07-01')) AS gone_at
    FROM cluster_launches
),
moments AS (
    SELECT DISTINCT instance_pool_id, unnest([launched_at, gone_at]
               || generate_series(launched_at::DATE::TIMESTAMP, gone_at, INTERVAL 1 DAY)) AS t
    FROM lives WHERE instance_pool_id IS NOT NULL AND gone_at > launched_at
),
levels AS (
    SELECT *, lead(t) OVER (PARTITION BY instance_pool_id ORDER BY t) - t AS length,
           (SELECT sum(nodes) FROM lives
            WHERE instance_pool_id = m.instance_pool_id AND launched_at <= t AND t < gone_at) AS held
    FROM moments m
)
SELECT instance_pool_id, t::DATE AS usage_date, max(held)::BIGINT AS peak_nodes,
       first(t ORDER BY held DESC, t) AS peak_at, coalesce(sum(epoch(length)) FILTER (held > 10), 0) AS seconds_over
FROM levels WHERE held > 0 GROUP BY ALL
