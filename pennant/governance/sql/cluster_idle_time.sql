-- Idle time per cluster. A stretch begins at the launch or at an attempt's end, unless another attempt is
-- running then.
WITH lives AS (
    SELECT *, greatest(num_workers, 0) + 1::BIGINT AS nodes,
           greatest(launched_at, least(terminated_at, TIMESTAMP '2025-07-01')) AS gone_at
    FROM cluster_launches
),
busy AS (
    SELECT cluster_id, greatest(started_at, launched_at) AS since, least(ended_at, gone_at) AS until
    FROM job_runs JOIN lives USING (cluster_id) WHERE since < until
),
pauses AS (SELECT cluster_id, launched_at AS t FROM lives UNION SELECT cluster_id, until FROM busy),
stretches AS (
    SELECT cluster_id,
           coalesce((SELECT min(since) FROM busy WHERE cluster_id = p.cluster_id AND since > t), gone_at) - t AS length
    FROM pauses p JOIN lives USING (cluster_id)
    WHERE NOT EXISTS (FROM busy WHERE cluster_id = p.cluster_id AND since <= t AND t < until)
)
SELECT cluster_id, epoch(gone_at - launched_at) AS life_seconds,
       life_seconds - sum(epoch(length)) AS busy_seconds, sum(epoch(length)) AS idle_seconds,
       sum(greatest(epoch(length) - 900, 0)) AS avoidable_seconds
FROM lives JOIN stretches USING (cluster_id) GROUP BY cluster_id, life_seconds
