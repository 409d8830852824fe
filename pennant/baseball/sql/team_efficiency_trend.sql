-- Home runs per payroll million with the year's rank, the change and the five-year figure.
WITH hitting AS (
    SELECT teamid, yearid,
           sum(coalesce(COLUMNS(['ab', 'h', 'doubles', 'triples', 'hr']), 0))::BIGINT
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
),
payrolls AS (
    SELECT teamid, yearid, sum(salary) AS total_payroll
    FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
),
rated AS (
    SELECT *, if(isnan(total_payroll), total_payroll,
          round((hr / nullif(total_payroll / 1000000, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE) AS rate
    FROM hitting LEFT JOIN payrolls USING (teamid, yearid)
)
SELECT teamid, yearid, rate AS hr_per_million,
       if(rate IS NULL, NULL, 1 + (SELECT count(*) FROM rated WHERE yearid = t.yearid AND rate > t.rate))::INT
           AS year_rank,
       rate - (SELECT rate FROM rated WHERE teamid = t.teamid AND yearid = t.yearid::BIGINT - 1) AS year_change,
       (SELECT sum(hr) / nullif(sum(total_payroll) / 1000000, 0) FROM rated
        WHERE teamid = t.teamid AND yearid BETWEEN t.yearid::BIGINT - 4 AND t.yearid AND rate IS NOT NULL) AS five_year
FROM rated t
