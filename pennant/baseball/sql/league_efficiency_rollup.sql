-- The efficiency figures by league and year, with subtotals.
WITH hitting AS (
    SELECT grouping(lgid, yearid) AS level, lgid, yearid,
           sum(coalesce(COLUMNS(['ab', 'h', 'doubles', 'triples', 'hr']), 0))::BIGINT
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
    GROUP BY CUBE (lgid, yearid) HAVING count(*) > 0
),
payrolls AS (
    SELECT grouping(lgid, yearid) AS level, lgid, yearid, sum(salary) AS total_payroll
    FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
    GROUP BY CUBE (lgid, yearid)
)
SELECT ['league_year', 'league', 'year', 'all'][b.level + 1] AS grain, b.lgid, b.yearid, total_payroll, ab, h, hr,
       round((h / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ba,
       round(((h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS slg,
       if(isnan(total_payroll), total_payroll,
          round((hr / nullif(total_payroll / 1000000, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE) AS hr_per_million
FROM hitting b LEFT JOIN payrolls p
  ON b.level = p.level AND b.lgid IS NOT DISTINCT FROM p.lgid AND b.yearid IS NOT DISTINCT FROM p.yearid
