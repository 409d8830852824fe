-- Each run against two retries, a minute between attempts, 30 minutes each and one run at a time.
WITH attempts AS (
    SELECT *, coalesce(ended_at, started_at) AS until,
           lag(until) OVER (PARTITION BY job_name, run_id ORDER BY started_at, attempt_id) AS previous_end
    FROM job_runs
),
runs AS (
    SELECT job_name, run_id, count(*) AS n_attempts, min(started_at) AS started_at, max(until) AS ended_at,
           last(outcome ORDER BY started_at, attempt_id) AS outcome,
           count(*) > 3 AS too_many_retries,
           count(*) FILTER (started_at < previous_end + INTERVAL 60 SECOND) > 0 AS retried_too_soon,
           bool_or(until > started_at + INTERVAL 1800 SECOND) AS over_time
    FROM attempts GROUP BY job_name, run_id
)
SELECT *, EXISTS (FROM runs WHERE job_name = r.job_name AND (started_at, run_id) < (r.started_at, r.run_id)
                              AND ended_at > r.started_at) AS overlapped
FROM runs r
