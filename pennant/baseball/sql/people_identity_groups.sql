-- Groups of player ids, as the closure of the links that shared outside ids make.
WITH RECURSIVE players AS (
    SELECT playerid,
           CASE WHEN regexp_matches(coalesce(retroid, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN retroid END AS retroid,
           CASE WHEN regexp_matches(coalesce(bbrefid, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN bbrefid END AS bbrefid
    FROM people WHERE regexp_matches(coalesce(playerid, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
),
links(here, there) AS (
    SELECT a.playerid, b.playerid FROM players a JOIN players b USING (retroid)
    UNION
    SELECT a.playerid, b.playerid FROM players a JOIN players b USING (bbrefid)
),
reach(playerid, here) AS (
    SELECT DISTINCT playerid, playerid FROM players
    UNION
    SELECT playerid, there FROM reach JOIN links USING (here)
)
SELECT playerid, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY playerid
