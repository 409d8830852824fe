-- The rows of each table that the load would drop, flag for their year and keep.
WITH judged(table_name, passes, yearid) AS (
    SELECT 'batting', playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL, yearid FROM batting
    UNION ALL SELECT 'salaries', playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL, yearid
        FROM salaries
    UNION ALL SELECT 'people', playerid IS NOT NULL, NULL FROM people
    UNION ALL SELECT 'schools', schoolid IS NOT NULL, NULL FROM schools
    UNION ALL SELECT 'college_playing', playerid IS NOT NULL AND schoolid IS NOT NULL, yearid FROM college_playing
    UNION ALL SELECT unnest(['batting', 'salaries', 'people', 'schools', 'college_playing']), NULL, NULL
)
SELECT table_name,
       count(passes) AS total_rows,
       count(*) FILTER (NOT passes) AS dropped_rows,
       count(*) FILTER (passes AND yearid NOT BETWEEN 1850 AND 2030) AS out_of_range_rows,
       count(*) FILTER (passes) AS passed_rows
FROM judged GROUP BY ALL
