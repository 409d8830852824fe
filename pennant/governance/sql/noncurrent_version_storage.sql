-- Live objects and old versions, from the time at which each row was replaced.
WITH versions AS (
    SELECT *, lead(created_at) OVER (PARTITION BY bucket_name, object_key ORDER BY created_at, version_id) AS replaced,
           replaced IS NULL AND NOT delete_marker AS is_live, replaced IS NOT NULL AND NOT delete_marker AS is_old
    FROM storage_objects
)
SELECT bucket_name, split_part(object_key, '/', 1) AS dataset,
       count(*) FILTER (is_live) AS live_objects,
       count(*) FILTER (replaced IS NULL AND delete_marker) AS deleted_objects,
       coalesce(sum(size_bytes) FILTER (is_live), 0)::BIGINT AS live_bytes,
       count(*) FILTER (is_old) AS old_versions,
       coalesce(sum(size_bytes) FILTER (is_old), 0)::BIGINT AS old_bytes,
       coalesce(sum(size_bytes) FILTER (is_old AND DATE '2025-07-01' - replaced::DATE >= 90), 0)::BIGINT AS stale_bytes
FROM versions GROUP BY ALL
