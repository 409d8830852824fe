-- Team efficiency over all rows. Going through text rounds a double's shortest decimal form, ties away from
-- zero.
SELECT teamid, yearid, total_payroll, ab, h, hr,
       round((h / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ba,
       round(((h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS slg,
       if(isnan(total_payroll), total_payroll,
          round((hr / nullif(total_payroll / 1000000, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE) AS hr_per_million
FROM {{baseball/aggregate_then_join}}
