-- Each cluster's shares of the daily compute bills of its app.
WITH lives AS (
    SELECT *, greatest(num_workers, 0) + 1::BIGINT AS nodes,
           greatest(launched_at, least(terminated_at, TIMESTAMP '2025-07-01')) AS gone_at
    FROM cluster_launches
),
bills AS (
    SELECT app, usage_date::TIMESTAMP AS day, usage_date + INTERVAL 1 DAY AS next_day, coalesce(sum(amount), 0)
        AS amount
    FROM billing_lines WHERE service = 'Compute' AND regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
    GROUP BY ALL
),
shares AS (
    SELECT cluster_id, nodes * epoch(least(gone_at, next_day) - greatest(launched_at, day)) AS used,
           amount * used / sum(used) OVER (PARTITION BY app, day) AS cost
    FROM lives JOIN bills ON app = tag_app AND launched_at < next_day AND gone_at > day AND gone_at > launched_at
)
SELECT cluster_id, tag_app, nodes * epoch(gone_at - launched_at) AS node_seconds, coalesce(sum(cost), 0) AS cost
FROM lives LEFT JOIN shares USING (cluster_id) GROUP BY ALL
