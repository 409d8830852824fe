-- Players and pay per team-year, by which of the two tables hold them.
WITH played AS (
    SELECT DISTINCT playerid, yearid, teamid, TRUE AS batted
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
),
paid AS (
    SELECT playerid, yearid, teamid, TRUE AS listed, sum(salary) AS pay
    FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
)
SELECT teamid, yearid,
       CASE 0 WHEN count(listed) THEN 'batting_only' WHEN count(batted) THEN 'salaries_only' ELSE 'both' END AS status,
       count(*) FILTER (batted AND listed) AS matched_players,
       count(*) FILTER (listed IS NULL) AS unpaid_players,
       count(*) FILTER (batted IS NULL) AS unplayed_players,
       sum(pay) AS total_payroll, sum(pay) FILTER (batted IS NULL) AS unplayed_payroll
FROM played FULL JOIN paid USING (playerid, yearid, teamid) GROUP BY ALL
