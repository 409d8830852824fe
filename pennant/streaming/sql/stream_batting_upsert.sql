-- The newest accepted change of each record.
SELECT * FROM batting_changes
WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint ORDER BY change_id DESC) = 1
