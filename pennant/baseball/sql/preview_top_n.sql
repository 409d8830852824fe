-- The first ten rows of team efficiency.
SELECT * FROM {{plans/team_efficiency}} ORDER BY yearid NULLS FIRST, teamid NULLS FIRST LIMIT 10
