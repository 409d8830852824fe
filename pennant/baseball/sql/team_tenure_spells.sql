-- Unbroken runs of years with one team. A run starts in each year that does not follow the one before.
WITH years AS (
    SELECT playerid, teamid, yearid, sum(coalesce(ab, 0)) AS ab, sum(coalesce(hr, 0)) AS hr,
           (SELECT sum(salary)
               FROM salaries WHERE playerid = b.playerid AND teamid = b.teamid AND yearid = b.yearid) AS pay,
           lag(yearid) OVER (PARTITION BY playerid, teamid ORDER BY yearid)
               IS DISTINCT FROM yearid::BIGINT - 1 AS starts
    FROM batting b WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
    GROUP BY playerid, teamid, yearid
),
spells AS (
    SELECT *, max(yearid) FILTER (starts) OVER (PARTITION BY playerid, teamid ORDER BY yearid) AS first_year FROM years
)
SELECT playerid, teamid, first_year, max(yearid) AS last_year,
       sum(ab)::BIGINT AS ab, sum(hr)::BIGINT AS hr, sum(pay) AS pay
FROM spells GROUP BY ALL
