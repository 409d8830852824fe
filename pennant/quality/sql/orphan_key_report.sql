-- Ids in the fact tables that no row of their register holds.
WITH orphans(table_name, column_name, missing_id, yearid) AS (
    SELECT 'batting', 'playerid', playerid, yearid FROM batting ANTI JOIN people USING (playerid)
    UNION ALL
    SELECT 'salaries', 'playerid', playerid, yearid FROM salaries ANTI JOIN people USING (playerid)
    UNION ALL
    SELECT 'college_playing', 'playerid', playerid, yearid FROM college_playing ANTI JOIN people USING (playerid)
    UNION ALL
    SELECT 'college_playing', 'schoolid', schoolid, yearid FROM college_playing ANTI JOIN schools USING (schoolid)
)
SELECT table_name, column_name, missing_id, count(*) AS n_rows, min(yearid) AS first_year, max(yearid) AS last_year
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
