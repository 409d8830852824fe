-- Batting average, exact and rounded in whole numbers.
SELECT teamid, yearid, h / nullif(ab, 0) AS exact_ba,
       sign(h) * sign(ab) * ((20000 * abs(h) + abs(ab)) // nullif(2 * abs(ab), 0)) / 10000 AS ba
FROM {{baseball/batting_rollup}}
