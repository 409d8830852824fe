-- Each player's year with all stints combined.
WITH seasons AS (
    SELECT playerid, yearid, count(DISTINCT teamid) AS n_teams,
           first(teamid ORDER BY stint DESC NULLS LAST, teamid) AS last_team,
           sum(coalesce(COLUMNS(['ab', 'h', 'doubles', 'triples', 'hr']), 0))::BIGINT
    FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
),
paid AS (
    SELECT playerid, yearid, sum(salary) AS pay
    FROM salaries WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
)
SELECT playerid, yearid, n_teams, last_team, ab, h, hr, pay,
       round((h / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ba,
       round(((h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS slg,
       if(isnan(pay), pay,
          round((hr / nullif(pay / 1000000, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE) AS hr_per_million
FROM seasons LEFT JOIN paid USING (playerid, yearid)
