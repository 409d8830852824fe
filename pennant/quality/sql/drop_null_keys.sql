-- The college years that name both a player and a school.
SELECT * FROM college_playing WHERE playerid IS NOT NULL AND schoolid IS NOT NULL
