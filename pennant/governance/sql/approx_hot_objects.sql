-- Objects with at least 0.2% of all reads.
SELECT bucket_name, object_key, count(DISTINCT request_id) AS reads, (sum(reads) OVER ())::BIGINT AS total_reads
FROM access_log WHERE verb = 'get' AND object_key IS NOT NULL
GROUP BY bucket_name, object_key QUALIFY reads >= 0.002 * total_reads
