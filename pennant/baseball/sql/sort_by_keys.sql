-- Team efficiency by year, then team.
SELECT * FROM {{plans/team_efficiency}} ORDER BY yearid NULLS FIRST, teamid NULLS FIRST
