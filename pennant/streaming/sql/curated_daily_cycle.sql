-- Loaded and streamed batting together, with the newest change of each record in place of all its rows.
WITH batting AS (FROM main.batting UNION ALL FROM {{sources/csv_typed_scan}})
SELECT * FROM {{plans/upsert_by_partition}}
