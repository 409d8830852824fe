-- Reads of raw files by the age of the latest version at the time.
WITH reads AS (
    SELECT *, requested_at::DATE - (
               SELECT max(created_at)::DATE FROM storage_objects
               WHERE bucket_name = 'landing' AND object_key = r.object_key AND NOT delete_marker
                 AND created_at <= r.requested_at) AS age
    FROM (SELECT DISTINCT * FROM access_log) r
    WHERE verb = 'get' AND bucket_name = 'landing' AND object_key IS NOT NULL AND http_status BETWEEN 200 AND 299
)
SELECT split_part(object_key, '/', 1) AS dataset,
       CASE WHEN age < 7 THEN 'under_7' WHEN age < 30 THEN '7_to_29' WHEN age < 90 THEN '30_to_89'
            WHEN age >= 90 THEN 'from_90' ELSE 'unknown' END AS age_band,
       count(*) AS n_reads, count(DISTINCT object_key) AS n_objects, coalesce(sum(bytes_moved), 0)::BIGINT AS bytes_read
FROM reads GROUP BY ALL
