-- Every successful request against all grants of its principal and role.
WITH requests AS (
    SELECT DISTINCT request_id, principal, role_name, requested_at,
           NOT EXISTS (FROM role_assignments a
                       WHERE a.principal = l.principal AND a.role_name = l.role_name
                         AND granted_at <= requested_at AND coalesce(revoked_at > requested_at, TRUE)) AS is_uncovered
    FROM access_log l WHERE http_status BETWEEN 200 AND 299
),
used AS (
    SELECT principal, role_name, count(*) AS n_requests, count(*) FILTER (is_uncovered) AS n_uncovered,
           max(requested_at) FILTER (is_uncovered) AS last_uncovered_at
    FROM requests GROUP BY ALL
),
held AS (
    SELECT DISTINCT principal, role_name, TRUE AS is_held FROM role_assignments
    WHERE granted_at <= '2025-07-01' AND coalesce(revoked_at > '2025-07-01', TRUE)
)
SELECT principal, role_name, coalesce(n_requests, 0) AS n_requests, coalesce(n_uncovered, 0) AS n_uncovered,
       last_uncovered_at, coalesce(is_held, FALSE) AS is_held,
       if(used.n_uncovered > 0, 'used_without_grant', 'never_used') AS finding
FROM used FULL JOIN held USING (principal, role_name)
WHERE principal IS NOT NULL AND role_name IS NOT NULL AND coalesce(used.n_uncovered > 0, TRUE)
