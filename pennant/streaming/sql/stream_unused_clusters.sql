-- Clusters on which no attempt started within 900 seconds of the launch.
SELECT cluster_id, launched_at, cluster_type, num_workers, tag_app
FROM cluster_launches c
WHERE NOT EXISTS (FROM job_runs WHERE cluster_id = c.cluster_id
                                  AND started_at BETWEEN launched_at AND launched_at + INTERVAL 900 SECOND)
