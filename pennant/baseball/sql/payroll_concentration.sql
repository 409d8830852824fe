-- Median pay, top-five share and Gini coefficient, straight from their definitions.
WITH paid AS (
    SELECT teamid, yearid, playerid, sum(salary) AS pay FROM salaries
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL AND isfinite(salary) AND salary > 0
    GROUP BY ALL
),
spread AS (
    SELECT teamid, yearid, sum(abs(a.pay - b.pay)) AS differences
    FROM paid a JOIN paid b USING (teamid, yearid) GROUP BY ALL
)
SELECT teamid, yearid, count(*) AS n_players, sum(pay) AS payroll, median(pay) AS median_pay,
       list_sum(max(pay, 5)) / payroll AS top_five_share, any_value(differences) / (2 * n_players * payroll) AS gini
FROM paid JOIN spread USING (teamid, yearid) GROUP BY teamid, yearid
