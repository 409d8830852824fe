-- Requests that break each access rule, per principal and bucket.
WITH requests AS (SELECT DISTINCT * FROM access_log),
breaches AS (
    SELECT 'plain_transport' AS rule_name, * FROM requests WHERE NOT tls
    UNION ALL SELECT 'public_access', * FROM requests WHERE principal IS NULL
    UNION ALL SELECT 'beyond_role', * FROM requests WHERE principal IS NOT NULL AND NOT CASE role_name
        WHEN 'admin' THEN TRUE
        WHEN 'engineer' THEN bucket_name IN ('landing', 'curated')
        WHEN 'etl' THEN bucket_name = 'curated' OR bucket_name = 'landing' AND verb IN ('get', 'list')
        WHEN 'analyst' THEN bucket_name = 'analytics' AND verb IN ('get', 'list')
        ELSE FALSE END
)
SELECT rule_name, principal, bucket_name, count(*) AS n_requests,
       count(*) FILTER (http_status BETWEEN 200 AND 299) AS n_succeeded,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM breaches GROUP BY ALL
