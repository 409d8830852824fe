-- Rows checked and failed per quality rule. A rule that is null for a row does not check it.
WITH verdicts(table_name, rule_name, holds) AS (
    SELECT 'batting', 'keys_present', playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL FROM batting
    UNION ALL SELECT 'batting', 'year_in_range', yearid BETWEEN 1850 AND 2030 FROM batting
    UNION ALL SELECT 'batting', 'stint_present', stint IS NOT NULL FROM batting
    UNION ALL SELECT 'batting', 'counts_not_negative', (ab | h | doubles | triples | hr) >= 0 FROM batting
    UNION ALL SELECT 'batting', 'hits_within_at_bats', h <= ab FROM batting
    UNION ALL SELECT 'batting', 'extra_bases_within_hits', doubles::BIGINT + triples + hr <= h FROM batting
    UNION ALL SELECT 'salaries', 'keys_present', playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
              FROM salaries
    UNION ALL SELECT 'salaries', 'year_in_range', yearid BETWEEN 1850 AND 2030 FROM salaries
    UNION ALL SELECT 'salaries', 'salary_present', salary IS NOT NULL FROM salaries
    UNION ALL SELECT 'salaries', 'salary_not_negative', salary >= 0 FROM salaries
    -- Every rule is reported, also for a table without rows.
    UNION ALL SELECT 'batting', unnest(['keys_present', 'year_in_range', 'stint_present', 'counts_not_negative',
                                        'hits_within_at_bats', 'extra_bases_within_hits']), NULL
    UNION ALL SELECT 'salaries', unnest(['keys_present', 'year_in_range', 'salary_present',
                                         'salary_not_negative']), NULL
)
SELECT table_name, rule_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed, failed = 0 AS passed
FROM verdicts GROUP BY table_name, rule_name
