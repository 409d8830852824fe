-- The expected dates of each job that have no start from 06:00 to 06:10 in New York.
WITH starts AS (
    SELECT job_name, started_at, timezone('America/New_York', timezone('UTC', started_at)) AS local_start,
           local_start::DATE AS local_date
    FROM job_runs WHERE started_by = 'schedule' AND attempt_no = 1
),
expected AS (
    SELECT job_name, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
    FROM starts GROUP BY job_name
)
SELECT job_name, local_date, if(count(started_at) = 0, 'missed', 'off_time') AS status,
       min(started_at) AS first_started_at
FROM expected LEFT JOIN starts USING (job_name, local_date)
GROUP BY job_name, local_date
HAVING count(*) FILTER (local_start::TIME >= TIME '06:00' AND local_start::TIME < TIME '06:10') = 0
