-- Summed batting beside summed pay.
SELECT * FROM {{baseball/batting_rollup}} LEFT JOIN {{baseball/payroll_rollup}} USING (teamid, yearid)
