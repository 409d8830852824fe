-- Each stint with its team's payroll that year.
SELECT playerid, yearid, stint, teamid,
       (SELECT sum(salary) FROM salaries s WHERE s.teamid = b.teamid AND s.yearid = b.yearid) AS total_payroll
FROM batting b
