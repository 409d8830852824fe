-- Each baseball file's verdict, and what became of the records of the loaded ones.
WITH lines AS (
    SELECT l.*, m.reason IS NOT NULL AS is_malformed,
           row_number() OVER (PARTITION BY dataset, file_id ORDER BY line_no) AS place,
           line_no <> 1 AND NOT regexp_full_match(l.line, '[ \t]*') AS is_record,
           line_no = 1 AND [lower(x) FOR x IN f] = [lower(x) FOR x IN names] AS is_good_header,
           CASE dataset WHEN 'Batting' THEN '' IN (f[1], f[2], f[4]) WHEN 'Salaries' THEN '' IN (f[1], f[2], f[4])
                        WHEN 'CollegePlaying' THEN '' IN (f[1], f[2]) ELSE f[1] = '' END AS lacks_key
    FROM {{sources/delivered_fields}} l JOIN {{sources/declared_columns}} USING (dataset)
    LEFT JOIN {{quality/malformed_line_quarantine}} m USING (dataset, file_id, line_no)
),
files AS (
    SELECT dataset, file_id, min(landed_at) AS landed_at, bool_or(is_good_header) AS is_sound,
           list(line ORDER BY line) FILTER (is_record) AS records
    FROM lines GROUP BY ALL
),
verdicts AS (
    SELECT dataset, file_id,
           CASE WHEN NOT is_sound THEN 'bad_header'
                WHEN len(records) > 0
                 AND row_number() OVER (PARTITION BY dataset, is_sound, records ORDER BY landed_at, file_id) > 1
                THEN 'resent' ELSE 'loaded' END AS verdict
    FROM files
)
SELECT dataset, file_id, verdict,
       count(*) FILTER (is_record) AS n_records,
       count(*) FILTER (verdict = 'loaded' AND is_malformed) AS n_malformed,
       count(*) FILTER (verdict = 'loaded' AND is_record AND NOT is_malformed AND lacks_key) AS n_dropped,
       count(*) FILTER (verdict = 'loaded' AND is_record AND NOT is_malformed AND NOT lacks_key) AS n_loaded,
       min(place) FILTER (verdict = 'loaded' AND is_malformed) AS first_bad_line
FROM lines JOIN verdicts USING (dataset, file_id) GROUP BY ALL
