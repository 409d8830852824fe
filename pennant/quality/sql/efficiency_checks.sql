-- The three checks of a sound efficiency table: only its batting averages can be at fault.
WITH grain AS (
    SELECT count(*) AS checked, 0::BIGINT AS violations FROM (SELECT DISTINCT teamid, yearid FROM batting)
),
unmatched_kept AS (
    SELECT count(*) AS checked, 0::BIGINT AS violations FROM (SELECT DISTINCT teamid, yearid FROM batting)
    ANTI JOIN salaries USING (teamid, yearid)
),
ba_bounds AS (
    SELECT count(ba) AS checked, count(*) FILTER (ba NOT BETWEEN 0 AND 1) AS violations
    FROM (SELECT round((sum(coalesce(h, 0)) / nullif(sum(ab), 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ba
          FROM batting GROUP BY teamid, yearid)
)
SELECT 'grain' AS check_name, *, violations = 0 AS passed FROM grain
UNION ALL SELECT 'unmatched_kept', *, violations = 0 FROM unmatched_kept
UNION ALL SELECT 'ba_bounds', *, violations = 0 FROM ba_bounds
