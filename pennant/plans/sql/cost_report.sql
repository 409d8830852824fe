-- The cost report of the delivered billing files.
WITH billing_lines AS {{sources/billing_scan}}
SELECT * FROM {{costs/report_rows}}
