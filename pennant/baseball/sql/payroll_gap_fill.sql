-- Seasons without known pay, with the latest known pay before them.
WITH paid AS (
    SELECT playerid, yearid, sum(salary) AS pay
    FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
),
known AS (SELECT * FROM paid WHERE pay IS NOT NULL),
gaps AS (
    SELECT DISTINCT playerid, yearid FROM batting ANTI JOIN known USING (playerid, yearid)
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
)
SELECT gaps.playerid, gaps.yearid, max(known.yearid) AS source_year, arg_max(pay, known.yearid) AS estimated_pay
FROM gaps LEFT JOIN known ON known.playerid = gaps.playerid AND known.yearid < gaps.yearid
GROUP BY ALL
