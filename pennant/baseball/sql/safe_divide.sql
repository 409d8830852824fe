-- The three ratios, unrounded.
SELECT teamid, yearid, h / nullif(ab, 0) AS ba, (h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0) AS slg,
       hr / nullif(total_payroll / 1000000, 0) AS hr_per_million
FROM {{baseball/aggregate_then_join}}
