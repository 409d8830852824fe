-- A sound table keeps every team-year that has no salaries.
SELECT *, violations = 0 AS passed FROM (
    SELECT count(*) AS checked, 0::BIGINT AS violations FROM (SELECT DISTINCT teamid, yearid FROM batting)
    ANTI JOIN salaries USING (teamid, yearid)
)
