-- Files with the same records, line for line, as an earlier file of their dataset.
WITH files AS (
    SELECT file_id, dataset, min(landed_at) AS landed_at, count(*) AS n_records,
           list(line_no || ':' || line ORDER BY line_no) AS content
    FROM landing_lines
    WHERE line_no != 1 AND trim(line, ' ' || chr(9)) != ''
    GROUP BY file_id, dataset
)
SELECT file_id, dataset, landed_at, n_records,
       first(file_id) OVER copies AS first_file_id, first(landed_at) OVER copies AS first_landed_at
FROM files
WINDOW copies AS (PARTITION BY dataset, content ORDER BY landed_at, file_id)
QUALIFY row_number() OVER copies > 1
