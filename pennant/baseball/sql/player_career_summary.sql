-- One row per batter.
WITH seasons AS (
    SELECT playerid, yearid,
           sum(coalesce(ab, 0))::BIGINT AS ab, sum(coalesce(h, 0))::BIGINT AS h, sum(coalesce(hr, 0))::BIGINT AS hr
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
),
paid AS (
    SELECT playerid, yearid, sum(salary) AS pay
    FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
)
SELECT playerid, min(yearid) AS first_year, max(yearid) AS last_year, count(*) AS seasons,
       sum(ab)::BIGINT AS ab, sum(h)::BIGINT AS h, sum(hr)::BIGINT AS hr,
       round((sum(s.h) / nullif(sum(s.ab), 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ba,
       first(yearid ORDER BY s.hr DESC, yearid) AS best_hr_year,
       (SELECT sum(pay) FROM paid WHERE playerid = s.playerid) AS earnings,
       (SELECT min(birthcountry) FROM people WHERE playerid = s.playerid) AS birthcountry,
       (SELECT count(DISTINCT schoolid) FROM college_playing WHERE playerid = s.playerid) AS n_schools
FROM seasons s GROUP BY playerid
