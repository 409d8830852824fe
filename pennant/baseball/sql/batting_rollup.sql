-- Batting summed per team and year.
SELECT teamid, yearid,
       sum(coalesce(COLUMNS(['ab', 'h', 'doubles', 'triples', 'hr']), 0))::BIGINT
FROM batting GROUP BY ALL
