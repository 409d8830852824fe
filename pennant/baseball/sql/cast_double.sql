-- The terms of the three ratios as doubles.
SELECT teamid, yearid, h::DOUBLE AS h, (h + doubles + 2 * triples + 3 * hr)::DOUBLE AS total_bases,
       ab::DOUBLE AS ab, hr::DOUBLE AS hr, total_payroll / 1000000 AS payroll_millions
FROM {{baseball/aggregate_then_join}}
