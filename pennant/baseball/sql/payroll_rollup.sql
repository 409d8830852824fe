-- Salaries summed per team and year.
SELECT teamid, yearid, sum(salary) AS total_payroll FROM salaries GROUP BY ALL
