-- The batting rows that have all their keys and an implausible year.
SELECT * FROM batting WHERE playerid IS NOT NULL AND teamid IS NOT NULL AND yearid NOT BETWEEN 1850 AND 2030
