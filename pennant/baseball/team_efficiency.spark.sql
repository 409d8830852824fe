-- Batting average, slugging and home runs per payroll million, by team and year.
--
-- Batting and pay are stacked and summed together, so one shuffle of partial sums does all the
-- work and no salary row can multiply a batting count. Pay without a team or a year belongs to
-- nobody, while batting without one forms a group of its own.
WITH facts AS (
    SELECT teamid, yearid, TRUE AS is_batting, ab, h, doubles, triples, hr, NULL AS salary
    FROM IDENTIFIER(:batting)
    UNION ALL
    SELECT teamid, yearid, FALSE, NULL, NULL, NULL, NULL, NULL, double(salary)
    FROM IDENTIFIER(:salaries)
    WHERE teamid IS NOT NULL AND yearid IS NOT NULL
),
team_years AS (
    SELECT teamid,
           yearid,
           sum(salary) AS total_payroll,
           zeroifnull(sum(ab)) AS ab,
           zeroifnull(sum(h)) AS h,
           zeroifnull(sum(hr)) AS hr,
           zeroifnull(sum(doubles)) + 2 * zeroifnull(sum(triples)) + 3 * zeroifnull(sum(hr)) AS extra_bases
    FROM facts
    GROUP BY teamid, yearid
    HAVING bool_or(is_batting)
)
SELECT * EXCEPT (extra_bases),
       round(try_divide(h, ab), 4) AS ba,
       round(try_divide(h + extra_bases, ab), 4) AS slg,
       round(try_divide(hr, total_payroll / 1e6), 4) AS hr_per_million
FROM team_years
