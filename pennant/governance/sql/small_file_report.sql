-- The folders whose live files under 128 MiB would fit into fewer files of that size.
WITH live AS (
    SELECT * FROM storage_objects
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY created_at DESC, version_id DESC) = 1
        AND NOT delete_marker
)
SELECT bucket_name, regexp_replace(object_key, '[^/]*$', '') AS folder, count(*) AS small_files,
       sum(coalesce(size_bytes, 0))::BIGINT AS small_bytes,
       greatest(ceil(small_bytes / 134217728), 1)::BIGINT AS files_needed
FROM live
WHERE coalesce(size_bytes, 0) < 134217728
GROUP BY bucket_name, folder
HAVING small_files > files_needed
