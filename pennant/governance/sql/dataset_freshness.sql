-- How long each dataset has gone without a write, against its own usual pause.
WITH days AS (
    SELECT DISTINCT bucket_name, split_part(object_key, '/', 1) AS dataset, created_at::DATE AS day
    FROM storage_objects
    WHERE NOT delete_marker AND created_at::DATE <= DATE '2025-07-01'
), pauses AS (
    SELECT *, day - lag(day) OVER (PARTITION BY bucket_name, dataset ORDER BY day) AS pause FROM days
)
SELECT bucket_name, dataset, count(*) AS write_days, max(day) AS last_written,
       avg(pause) AS usual_pause_days, (DATE '2025-07-01' - max(day))::INTEGER AS days_since,
       coalesce(days_since > 3 * usual_pause_days, false) AS overdue
FROM pauses
GROUP BY bucket_name, dataset
