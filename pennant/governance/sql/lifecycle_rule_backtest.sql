-- Every raw version on every day of the half year, and every read, under nine rules.
WITH rules AS (FROM (VALUES (7), (14), (30)) m(move_days), (VALUES (60), (90), (120)) e(expire_days)),
versions AS (FROM storage_objects WHERE bucket_name = 'landing' AND NOT delete_marker),
stored AS (
    SELECT DATE '2025-01-01' + day::INT - created_at::DATE AS age, sum(size_bytes)::DOUBLE AS bytes
    FROM versions, range(181) days(day) WHERE age >= 0 GROUP BY ALL
),
requests AS (
    SELECT DISTINCT request_id, object_key, requested_at FROM access_log
    WHERE bucket_name = 'landing' AND verb = 'get' AND http_status BETWEEN 200 AND 299
      AND requested_at::DATE BETWEEN '2025-01-01' AND '2025-06-30'
),
reads AS (
    SELECT min(requested_at::DATE - created_at::DATE) AS age
    FROM requests JOIN versions USING (object_key) WHERE created_at <= requested_at GROUP BY request_id
)
SELECT move_days, expire_days,
       (SELECT 1 - sum(bytes * CASE WHEN age >= expire_days THEN 0 WHEN age >= move_days THEN 0.6 ELSE 1 END)
                   / nullif(sum(bytes), 0) FROM stored) AS saving_share,
       (SELECT count(*) FROM reads WHERE age >= move_days AND age < expire_days) AS infrequent_reads,
       (SELECT count(*) FROM reads WHERE age >= expire_days) AS failed_reads
FROM rules
