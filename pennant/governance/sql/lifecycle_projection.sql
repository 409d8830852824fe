-- Raw bytes per tier on each of 91 days, ageing every object on its own.
WITH aged AS (
    SELECT *, as_of - created_at::DATE AS age
    FROM (SELECT *, DATE '2025-07-01' + unnest(range(91))::INT AS as_of
          FROM storage_objects WHERE bucket_name = 'landing' AND NOT delete_marker)
)
SELECT split_part(object_key, '/', 1) AS dataset, as_of,
       coalesce(sum(size_bytes) FILTER (age < 30), 0)::BIGINT AS standard_bytes,
       coalesce(sum(size_bytes) FILTER (age BETWEEN 30 AND 89), 0)::BIGINT AS infrequent_bytes,
       coalesce(sum(size_bytes) FILTER (age >= 90), 0)::BIGINT AS expired_bytes
FROM aged GROUP BY ALL
