-- Sessions per principal, over the requests that were logged within 72 hours.
WITH requests AS (
    SELECT *, requested_at > lag(requested_at) OVER in_order + INTERVAL 30 MINUTE AS follows_pause
    FROM (SELECT DISTINCT * FROM access_log)
    WHERE principal IS NOT NULL AND logged_at <= requested_at + INTERVAL 72 HOUR
    WINDOW in_order AS (PARTITION BY principal ORDER BY requested_at)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY principal ORDER BY requested_at) AS n FROM requests
)
SELECT principal, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS n_requests,
       count(*) FILTER (http_status = 403) AS n_refused, coalesce(sum(bytes_moved), 0)::BIGINT AS bytes_moved
FROM numbered GROUP BY principal, n
