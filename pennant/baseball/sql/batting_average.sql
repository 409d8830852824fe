-- Hits per at-bat of each team and year.
SELECT teamid, yearid, ab, h, round((h / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ba
FROM {{baseball/batting_rollup}}
