-- Each stint's counts with nulls as 0.
SELECT playerid, yearid, stint, teamid, coalesce(COLUMNS('^(ab|h|doubles|triples|hr)$'), 0)::BIGINT AS "\1"
FROM batting
