-- Records, dropped records, odd years and loaded rows of each delivered file.
SELECT dataset, file_id,
       count(passes) AS total_rows,
       count(*) FILTER (NOT passes) AS dropped_rows,
       count(*) FILTER (passes AND yearid NOT BETWEEN 1850 AND 2030) AS out_of_range_rows,
       count(*) FILTER (passes) AS passed_rows
FROM {{quality/gated_records}} GROUP BY ALL
