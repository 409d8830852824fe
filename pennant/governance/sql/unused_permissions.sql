-- What each principal's role allows but the principal has not done in the 90 days up to the snapshot.
WITH granted(role_name, buckets, accesses) AS (
    VALUES ('admin', ['landing', 'curated', 'analytics'], ['read', 'write']),
           ('engineer', ['landing', 'curated'], ['read', 'write']),
           ('etl', ['curated'], ['read', 'write']),
           ('etl', ['landing'], ['read']),
           ('analyst', ['analytics'], ['read'])
), held AS (
    SELECT DISTINCT principal, role_name, b.bucket_name, a.access
    FROM access_log JOIN granted USING (role_name), unnest(buckets) b(bucket_name), unnest(accesses) a(access)
    WHERE principal IS NOT NULL
), used AS (
    SELECT principal, role_name, bucket_name, if(verb IN ('get', 'list'), 'read', 'write') AS access,
           max(requested_at) AS last_used_at
    FROM access_log
    WHERE http_status BETWEEN 200 AND 299
    GROUP BY ALL
)
SELECT principal, role_name, bucket_name, access, last_used_at
FROM held LEFT JOIN used USING (principal, role_name, bucket_name, access)
WHERE last_used_at IS NULL OR last_used_at < TIMESTAMP '2025-07-01' - INTERVAL 90 DAYS
