-- Each curated object whose live version is not the one that was live on 1 June 2025.
WITH curated AS (FROM storage_objects WHERE bucket_name = 'curated'),
now AS (
    FROM curated
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY created_at DESC, version_id DESC) = 1 AND NOT delete_marker
),
earlier AS (
    FROM curated WHERE created_at <= '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY created_at DESC, version_id DESC) = 1 AND NOT delete_marker
)
SELECT object_key,
       CASE WHEN now.version_id IS NULL THEN 'undelete' WHEN earlier.version_id IS NULL THEN 'remove'
            ELSE 'revert' END AS action,
       now.version_id AS current_version_id, earlier.version_id AS target_version_id,
       coalesce(earlier.size_bytes, 0) AS restore_bytes
FROM now FULL JOIN earlier USING (object_key) WHERE now.version_id IS DISTINCT FROM earlier.version_id
