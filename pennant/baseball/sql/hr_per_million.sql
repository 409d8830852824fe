-- Home runs per payroll million of each team and year.
SELECT teamid, yearid, hr, total_payroll,
       if(isnan(total_payroll), total_payroll,
          round((hr / nullif(total_payroll / 1000000, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE) AS hr_per_million
FROM {{baseball/aggregate_then_join}}
