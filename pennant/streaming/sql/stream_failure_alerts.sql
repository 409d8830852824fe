-- Each run's third failure, unless the run succeeded before it.
WITH counted AS (
    SELECT *,
           count(*) FILTER (outcome IN ('failed', 'timeout')) OVER so_far AS n_failures,
           count(*) FILTER (outcome = 'success') OVER so_far AS n_successes
    FROM job_runs WHERE ended_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY job_name, run_id ORDER BY ended_at, attempt_id)
)
SELECT job_name, run_id, attempt_id, ended_at AS alerted_at, outcome, error_text,
       (SELECT max(ended_at) FROM job_runs s
        WHERE s.job_name = c.job_name AND s.outcome = 'success' AND s.ended_at < c.ended_at) AS last_success_at
FROM counted c WHERE outcome IN ('failed', 'timeout') AND n_failures = 3 AND n_successes = 0
