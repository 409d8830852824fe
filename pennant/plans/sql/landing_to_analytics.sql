-- Team efficiency over the delivered records that have all their keys.
WITH batting AS (
    FROM {{sources/csv_typed_scan}} WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
),
salaries AS (
    FROM {{sources/csv_permissive_scan}} WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
)
SELECT * FROM {{plans/team_efficiency}}
