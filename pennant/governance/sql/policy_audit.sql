-- One row per launch and rule of the cost policy that it breaks.
WITH violations(cluster_id, field, kind, found) AS (
    SELECT cluster_id, 'autotermination_minutes', 'range', autotermination_minutes::VARCHAR FROM cluster_launches
    WHERE autotermination_minutes > 15
    UNION ALL
    SELECT cluster_id, 'num_workers', 'range', num_workers::VARCHAR FROM cluster_launches
    WHERE num_workers NOT BETWEEN 1 AND 8
    UNION ALL
    SELECT cluster_id, 'cluster_type', 'fixed', cluster_type FROM cluster_launches
    WHERE cluster_type <> 'job'
    UNION ALL
    SELECT cluster_id, 'tag_app', 'fixed', tag_app FROM cluster_launches
    WHERE tag_app <> 'dugout'
    UNION ALL
    SELECT cluster_id, 'tag_costcenter', 'fixed', tag_costcenter FROM cluster_launches
    WHERE tag_costcenter <> '1234'
    UNION ALL
    SELECT cluster_id, 'node_type_id', 'allowlist', node_type_id FROM cluster_launches
    WHERE node_type_id NOT IN ('m5.large', 'm5.xlarge', 'm5.2xlarge', 'c5.large', 'c5.xlarge', 'c5.2xlarge',
                               'r5.large', 'r5.xlarge')
    UNION ALL
    SELECT cluster_id, 'driver_node_type_id', 'allowlist', driver_node_type_id FROM cluster_launches
    WHERE driver_node_type_id NOT IN ('m5.large', 'm5.xlarge')
    UNION ALL
    SELECT cluster_id, 'spark_version', 'regex', spark_version FROM cluster_launches
    WHERE NOT regexp_full_match(spark_version, '.*-lts-.*')
    UNION ALL
    SELECT cluster_id, 'instance_pool_id', 'required', instance_pool_id FROM cluster_launches
    WHERE instance_pool_id IS NULL
    UNION ALL
    SELECT cluster_id, 'cluster_profile', 'forbidden', cluster_profile FROM cluster_launches
    WHERE cluster_profile IS NOT NULL
)
SELECT * FROM violations
