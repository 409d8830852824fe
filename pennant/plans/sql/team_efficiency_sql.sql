-- The SQL job gives the same rows as the job on raw files.
SELECT * FROM {{plans/team_efficiency}}
