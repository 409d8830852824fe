-- Raw objects with their age, tier and due action on 2025-07-01.
SELECT version_id, object_key, size_bytes, (DATE '2025-07-01' - created_at::DATE)::INT AS age_days,
       CASE WHEN age_days < 30 THEN 'standard' WHEN age_days < 90 THEN 'infrequent' ELSE 'expired' END AS tier,
       CASE WHEN tier = 'expired' THEN 'delete'
            WHEN tier = 'infrequent' AND storage_class IS DISTINCT FROM 'infrequent' THEN 'move'
            ELSE 'none' END AS due
FROM storage_objects WHERE bucket_name = 'landing' AND NOT delete_marker
