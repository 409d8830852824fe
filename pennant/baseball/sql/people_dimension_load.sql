-- One row per player id with a name and real dates.
WITH offers AS (
    SELECT playerid, people AS source_row,
           nullif(concat_ws(' ', nullif(trim(namefirst, ' '), ''), nullif(trim(namelast, ' '), '')), '') AS name,
           if(birthyear BETWEEN 1000 AND 9999, try(make_date(birthyear, birthmonth, birthday)), NULL) AS born,
           [CASE WHEN contains(x, '0000') THEN NULL
                 WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d') THEN try_strptime(x, '%Y-%m-%d')::DATE
                 WHEN regexp_full_match(x, '\d\d/\d\d/\d{4}') THEN try_strptime(x, '%m/%d/%Y')::DATE END
            FOR x IN [debut, finalgame]] AS games
    FROM people WHERE playerid IS NOT NULL
)
SELECT playerid, min(name) AS full_name, min(born) AS birth_date, min(games[1]) AS debut_date,
       max(games[2]) AS final_date, count(*) AS n_rows, count(DISTINCT source_row) > 1 AS conflicting
FROM offers GROUP BY playerid
