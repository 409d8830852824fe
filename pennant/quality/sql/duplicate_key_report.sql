-- Complete keys that several rows hold, with the number of different rows among them.
WITH counted AS (
    SELECT 'batting' AS table_name, playerid, yearid, stint, count(*) AS n_rows, count(DISTINCT t) AS n_variants
    FROM batting t WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND stint IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'salaries' AS table_name, playerid, yearid, teamid, count(*) AS n_rows, count(DISTINCT t) AS n_variants
    FROM salaries t WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'people' AS table_name, playerid, count(*) AS n_rows, count(DISTINCT t) AS n_variants
    FROM people t WHERE playerid IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'schools' AS table_name, schoolid, count(*) AS n_rows, count(DISTINCT t) AS n_variants
    FROM schools t WHERE schoolid IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'college_playing' AS table_name, playerid, schoolid, yearid, count(*) AS n_rows,
        count(DISTINCT t) AS n_variants
    FROM college_playing t WHERE playerid IS NOT NULL AND schoolid IS NOT NULL AND yearid IS NOT NULL GROUP BY ALL
)
SELECT table_name, playerid, yearid, stint, teamid, schoolid, n_rows, n_variants FROM counted WHERE n_rows > 1
