-- Team batting averages outside 0 to 1.
SELECT *, violations = 0 AS passed FROM (
    SELECT count(ba) AS checked, count(*) FILTER (ba NOT BETWEEN 0 AND 1) AS violations
    FROM (SELECT round((sum(coalesce(h, 0)) / nullif(sum(ab), 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ba
          FROM batting GROUP BY teamid, yearid)
)
