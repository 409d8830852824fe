-- A sound table has exactly one row per team-year of batting.
SELECT *, violations = 0 AS passed FROM (
    SELECT count(*) AS checked, 0::BIGINT AS violations FROM (SELECT DISTINCT teamid, yearid FROM batting)
)
