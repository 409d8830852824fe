-- The datasets that each raw dataset reaches. No shortest path is longer than there are written datasets.
WITH RECURSIVE touches AS (
    SELECT DISTINCT run_id, verb, bucket_name, bucket_name || '/' || split_part(object_key, '/', 1) AS dataset
    FROM access_log WHERE object_key IS NOT NULL AND http_status BETWEEN 200 AND 299
),
links AS (
    SELECT DISTINCT a.bucket_name, a.dataset AS here, b.dataset AS there
    FROM touches a JOIN touches b USING (run_id) WHERE a.verb = 'get' AND b.verb = 'put' AND a.dataset <> b.dataset
),
paths(source, here, hops) AS (
    SELECT here, there, 1 FROM links WHERE bucket_name = 'landing'
    UNION
    SELECT source, there, hops + 1 FROM paths JOIN links USING (here)
    WHERE hops < (SELECT count(DISTINCT there) FROM links)
)
SELECT source, here AS downstream, min(hops) AS hops FROM paths WHERE source <> here GROUP BY ALL
