-- Spend per day and service, without the lines that came over 35 days late.
WITH lines AS (
    SELECT *, exported_at::DATE - usage_date > 35 AS late,
           FALSE IN [regexp_matches(coalesce(tag, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
                     FOR tag IN [app, env, owner, costcenter]] AS untagged
    FROM billing_lines WHERE usage_date IS NOT NULL
)
SELECT usage_date, service, count(*) FILTER (NOT late) AS n_lines,
       coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(amount) FILTER (NOT late AND untagged), 0)::DECIMAL(28, 2) AS untagged_amount,
       count(*) FILTER (late) AS late_lines
FROM lines GROUP BY ALL
