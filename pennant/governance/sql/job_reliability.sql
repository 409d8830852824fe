-- Per job: how its runs ended, what the retries saved, and the time that failed attempts took.
WITH attempts AS (
    SELECT *, greatest(epoch(ended_at - started_at), 0) AS took,
           row_number() OVER (PARTITION BY job_name, run_id ORDER BY started_at, attempt_id) AS place
    FROM job_runs
)
SELECT job_name, count(DISTINCT run_id) AS n_runs,
       count(*) FILTER (outcome = 'success' AND place = 1) AS first_try_runs,
       count(DISTINCT run_id) FILTER (outcome = 'success') - first_try_runs AS rescued_runs,
       n_runs - first_try_runs - rescued_runs AS unsuccessful_runs,
       (first_try_runs + rescued_runs) / n_runs AS success_share,
       coalesce(sum(took) FILTER (outcome IN ('failed', 'timeout')), 0) AS lost_seconds,
       max(took) FILTER (outcome = 'success') / 1800 AS time_limit_share
FROM attempts
GROUP BY job_name
