-- The lines of the cost report over the billing table.
SELECT rtrim(format('{:<24} {:<32} {:>16} {:>12} lines {:>8}',
                    CASE section WHEN 'tag' THEN 'Tagged with ' || label ELSE coalesce(label, upper(section)) END,
                    coalesce(usage_type, ''), coalesce('$' || amount, ''), n_lines,
                    coalesce(if(section = 'tag', pct::BIGINT::VARCHAR, pct::DECIMAL(38, 1)::VARCHAR) || '%', '')))
                        AS line
FROM {{costs/report_rows}}
