-- The team-years whose summed batting differs before and after the corrections.
WITH stored AS (
    SELECT * FROM batting WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
), sums AS (
    SELECT state, teamid, yearid, sum(coalesce(COLUMNS(['ab', 'h', 'doubles', 'triples', 'hr']), 0))::BIGINT
    FROM (SELECT 'before' AS state, * FROM stored UNION ALL SELECT 'after', * FROM {{plans/upsert_by_partition}})
    GROUP BY state, teamid, yearid
), figures AS (
    SELECT *, h + doubles + 2 * triples + 3 * hr AS bases FROM sums
)
SELECT teamid, yearid,
       CASE WHEN b.ab IS NULL THEN 'added' WHEN a.ab IS NULL THEN 'removed' ELSE 'changed' END AS status,
       b.ab AS ab_before, a.ab AS ab_after, b.hr AS hr_before, a.hr AS hr_after,
       b.h / nullif(b.ab, 0) AS ba_before, a.h / nullif(a.ab, 0) AS ba_after,
       b.bases / nullif(b.ab, 0) AS slg_before, a.bases / nullif(a.ab, 0) AS slg_after
FROM (FROM figures WHERE state = 'before') b FULL JOIN (FROM figures WHERE state = 'after') a USING (teamid, yearid)
WHERE (b.ab, b.h, b.hr, b.bases) IS DISTINCT FROM (a.ab, a.h, a.hr, a.bases)
