-- Team efficiency under the names that box scores use.
SELECT * FROM {{plans/team_efficiency}}
    AS renamed("teamID", "yearID", total_payroll, "AB", "H", "HR", "BA", "SLG", "HR_per_Million")
