-- Records, dropped records, odd years and loaded rows of each delivered dataset.
SELECT lower(dataset) AS table_name,
       count(passes) AS total_rows,
       count(*) FILTER (NOT passes) AS dropped_rows,
       count(*) FILTER (passes AND yearid NOT BETWEEN 1850 AND 2030) AS out_of_range_rows,
       count(*) FILTER (passes) AS passed_rows
FROM (VALUES ('Batting'), ('People'), ('Salaries'), ('Schools'), ('CollegePlaying')) datasets(dataset)
LEFT JOIN {{quality/gated_records}} USING (dataset)
GROUP BY ALL
