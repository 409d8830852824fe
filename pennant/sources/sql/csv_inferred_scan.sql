-- Writing the table and reading it back changes nothing.
SELECT * FROM college_playing
