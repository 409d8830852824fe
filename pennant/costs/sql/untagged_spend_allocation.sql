-- Untagged spend split by largest remainders, in whole cents.
WITH sums AS (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, service,
           CASE WHEN regexp_matches(coalesce(costcenter, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') THEN costcenter END
               AS costcenter,
           (coalesce(sum(amount), 0) * 100)::HUGEINT AS cents
    FROM billing_lines WHERE usage_date IS NOT NULL GROUP BY ALL
),
pooled AS (
    SELECT *, if(costcenter IS NOT NULL AND cents > 0, cents, NULL) AS weight, sum(weight) OVER same_pool AS weights,
           sum(if(costcenter IS NULL, cents, 0)) OVER same_pool AS pool
    FROM sums WINDOW same_pool AS (PARTITION BY usage_month, service)
),
shares AS (
    SELECT *, abs(pool) * weight // weights AS share, abs(pool) - sum(share) OVER same_pool AS left_over,
           row_number() OVER (same_pool ORDER BY abs(pool) * weight % weights DESC NULLS LAST, costcenter) AS place
    FROM pooled WINDOW same_pool AS (PARTITION BY usage_month, service)
)
SELECT usage_month, service, costcenter,
       (if(costcenter IS NULL, 0, cents)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS direct,
       (if(costcenter IS NULL, pool, coalesce(sign(pool) * (share + (place <= left_over)::INT), 0))::DECIMAL(28, 0)
        * 0.01)::DECIMAL(28, 2) AS allocated,
       (direct + allocated)::DECIMAL(28, 2) AS charged
FROM shares WHERE costcenter IS NOT NULL OR pool <> 0 AND weights IS NULL
