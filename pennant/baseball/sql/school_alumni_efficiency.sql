-- The careers of each school's alumni, summed.
WITH careers AS (
    SELECT playerid, TRUE AS batted, sum(ab) AS ab, sum(h) AS h, sum(hr) AS hr
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY playerid
),
paid AS (
    SELECT playerid, sum(salary) AS pay
    FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY playerid
),
totals AS (
    SELECT schoolid, (SELECT min(name_full) FROM schools WHERE schoolid = alumni.schoolid) AS school_name,
           count(*) AS n_alumni, count(batted) AS n_batted,
           sum(coalesce(ab, 0))::BIGINT AS ab, sum(coalesce(h, 0))::BIGINT AS h, sum(coalesce(hr, 0))::BIGINT AS hr,
           sum(pay) AS earnings
    FROM (SELECT DISTINCT playerid, schoolid FROM college_playing) alumni
    LEFT JOIN careers USING (playerid) LEFT JOIN paid USING (playerid)
    WHERE playerid IS NOT NULL AND schoolid IS NOT NULL
    GROUP BY schoolid
)
SELECT *, round((h / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ba,
       if(isnan(earnings), earnings,
          round((hr / nullif(earnings / 1000000, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE) AS hr_per_million
FROM totals
