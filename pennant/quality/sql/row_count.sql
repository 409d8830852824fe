-- The number of rows in each source table.
SELECT 'batting' AS table_name, count(*) AS n_rows FROM batting
UNION ALL SELECT 'salaries', count(*) FROM salaries
UNION ALL SELECT 'people', count(*) FROM people
UNION ALL SELECT 'schools', count(*) FROM schools
UNION ALL SELECT 'college_playing', count(*) FROM college_playing
UNION ALL SELECT 'billing_lines', count(*) FROM billing_lines
