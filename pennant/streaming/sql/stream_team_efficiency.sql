-- Team efficiency over the rows that have all their keys.
WITH batting AS (FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL),
salaries AS (FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL)
SELECT * FROM {{plans/team_efficiency}}
