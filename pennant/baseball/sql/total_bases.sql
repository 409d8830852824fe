-- Bases per team and year: one for a single, up to four for a home run.
SELECT teamid, yearid, (h - doubles - triples - hr) + 2 * doubles + 3 * triples + 4 * hr AS total_bases
FROM {{baseball/batting_rollup}}
