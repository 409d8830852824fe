-- Batting with the newest change of each record in place of all its rows.
WITH winners AS (
    SELECT * FROM batting_changes
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint ORDER BY change_id DESC) = 1
),
merged AS (
    SELECT * FROM batting b
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
      AND NOT EXISTS (FROM winners w
                      WHERE w.playerid = b.playerid AND w.yearid = b.yearid AND w.stint IS NOT DISTINCT FROM b.stint)
    UNION ALL
    SELECT * EXCLUDE (change_id, batch_date) FROM winners
)
SELECT * FROM merged
