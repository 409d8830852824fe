-- The table, read by its name.
SELECT * FROM salaries
