-- Launches and violations per pool, in the four windows of a day that each launch lies in.
WITH launches AS (
    SELECT time_bucket(INTERVAL 6 HOUR, launched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           instance_pool_id,
           cluster_id IN (SELECT cluster_id FROM {{governance/policy_audit}}) AS violates
    FROM cluster_launches
)
SELECT window_start, instance_pool_id, count(*) AS n_launches, count(*) FILTER (violates) AS n_violating,
       n_violating / n_launches AS violating_share
FROM launches GROUP BY window_start, instance_pool_id
