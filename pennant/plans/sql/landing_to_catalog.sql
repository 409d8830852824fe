-- Team rosters from the delivered records that have their keys.
WITH seasons AS (
    SELECT teamid, yearid, playerid,
           coalesce(sum(ab), 0)::BIGINT AS ab, coalesce(sum(h), 0)::BIGINT AS h, coalesce(sum(hr), 0)::BIGINT AS hr
    FROM {{sources/csv_typed_scan}}
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
),
pay AS (SELECT teamid, yearid, playerid, sum(salary) AS pay FROM {{sources/csv_permissive_scan}} GROUP BY ALL),
names AS (SELECT playerid, min(namelast) AS namelast FROM {{plans/ingest_people}} GROUP BY ALL),
last_schools AS (
    SELECT f[1] AS playerid, f[2] AS schoolid
    FROM {{sources/delivered_records}} WHERE dataset = 'CollegePlaying' AND f[1] <> '' AND f[2] <> ''
    QUALIFY row_number() OVER (
        PARTITION BY f[1] ORDER BY try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS INT) DESC NULLS LAST, f[2]
    ) = 1
)
SELECT teamid, yearid, playerid, namelast, schoolid, ab, h, hr, pay
FROM seasons LEFT JOIN pay USING (teamid, yearid, playerid)
LEFT JOIN names USING (playerid) LEFT JOIN last_schools USING (playerid)
