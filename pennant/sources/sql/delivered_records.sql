-- The delivered lines that are neither a header nor empty, with their fields.
SELECT * FROM {{sources/delivered_fields}} WHERE line_no <> 1 AND NOT regexp_full_match(line, '[ \t]*')
