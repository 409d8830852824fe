-- Team efficiency rebuilt in full from corrected batting, with the years that have changes marked.
WITH batting AS {{plans/upsert_by_partition}},
salaries AS (FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL),
accepted AS (FROM batting_changes WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL)
SELECT *, yearid IN (SELECT yearid FROM accepted) AS refreshed FROM {{plans/team_efficiency}}
