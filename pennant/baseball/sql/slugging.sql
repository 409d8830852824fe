-- Bases per at-bat of each team and year.
SELECT teamid, yearid, ab,
       round(((h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS slg
FROM {{baseball/batting_rollup}}
