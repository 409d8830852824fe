-- The ten best sluggers of each league and year among players with 300 at-bats.
WITH seasons AS (
    SELECT yearid, lgid, playerid,
           sum(coalesce(COLUMNS(['ab', 'h', 'doubles', 'triples', 'hr']), 0))::BIGINT
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL AND lgid IS NOT NULL
    GROUP BY ALL
)
SELECT yearid, lgid, playerid, ab, hr,
       round(((h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS slg,
       (rank() OVER (PARTITION BY yearid, lgid ORDER BY slg DESC))::INT AS slg_rank
FROM seasons WHERE ab >= 300 QUALIFY slg_rank <= 10
