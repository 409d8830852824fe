-- Every version of the batting rows, valid until the next version of its record.
WITH changes AS (
    SELECT DISTINCT * FROM batting_changes WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
),
versions AS (
    SELECT playerid, yearid, stint, change_id, batch_date AS valid_from, teamid, ab, h, hr
    FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY playerid, yearid, stint ORDER BY batch_date)
    UNION ALL
    SELECT playerid, yearid, stint, NULL, NULL, teamid, ab, h, hr
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
)
SELECT playerid, yearid, stint, change_id, valid_from,
       (SELECT min(later.valid_from) FROM versions later
        WHERE later.playerid = v.playerid AND later.yearid = v.yearid AND later.stint IS NOT DISTINCT FROM v.stint
          AND (v.valid_from IS NULL OR later.valid_from > v.valid_from)) AS valid_to,
       teamid, ab, h, hr
FROM versions v
