-- Player ids with the same birth and names at most two edits apart. The SQL function counts edits of bytes, so the
-- characters of each pair of names are first mapped to one byte each.
WITH named AS (
    SELECT *, lower(trim(namefirst, ' ')) || ' ' || lower(trim(namelast, ' ')) AS name FROM people
),
pairs AS (
    SELECT a.playerid AS playerid_a, b.playerid AS playerid_b, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS characters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM named a JOIN named b USING (birthyear, birthmonth, birthday, birthcity)
    WHERE a.playerid < b.playerid
)
SELECT playerid_a, playerid_b,
       min(levenshtein(translate(name_a, characters, bytes), translate(name_b, characters, bytes)))::INT AS distance
FROM pairs GROUP BY ALL HAVING distance <= 2
