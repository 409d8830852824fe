-- Batting and pay by age.
WITH seasons AS (
    SELECT playerid, yearid,
           sum(coalesce(ab, 0))::BIGINT AS ab, sum(coalesce(h, 0))::BIGINT AS h, sum(coalesce(hr, 0))::BIGINT AS hr
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
),
paid AS (
    SELECT playerid, yearid, sum(salary) AS pay
    FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
),
aged AS (
    SELECT *, yearid::BIGINT - (SELECT min(birthyear) FROM people WHERE playerid = seasons.playerid) AS years
    FROM seasons LEFT JOIN paid USING (playerid, yearid)
)
SELECT if(years BETWEEN 15 AND 60, years, NULL)::INT AS age, count(*) AS n_seasons,
       sum(ab)::BIGINT AS ab, sum(h)::BIGINT AS h, sum(hr)::BIGINT AS hr, sum(h) / nullif(sum(ab), 0) AS ba,
       count(pay) AS paid_seasons, avg(pay) AS mean_pay,
       sum(hr) FILTER (pay IS NOT NULL) / nullif(sum(pay) / 1000000, 0) AS hr_per_million
FROM aged GROUP BY 1
