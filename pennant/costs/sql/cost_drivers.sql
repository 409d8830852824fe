-- Usage types ranked by spend. A percent is the exact ratio n / d, with ties going to the even neighbour.
WITH sums AS (
    SELECT service, usage_type, count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM billing_lines GROUP BY ALL
)
SELECT service, usage_type, n_lines, amount,
       (SELECT sign(amount) * sign(total) * (n // d + (2 * (n % d) > d OR 2 * (n % d) = d AND n // d % 2 = 1)::INT)
        FROM (SELECT abs(amount * 100)::HUGEINT * 1000 AS n, nullif(abs(total * 100)::HUGEINT, 0) AS d)) / 10 AS pct,
       row_number() OVER by_spend AS spend_rank, (sum(amount) OVER by_spend)::DECIMAL(28, 2) AS running_amount
FROM (SELECT *, sum(amount) OVER () AS total FROM sums)
WINDOW by_spend AS (ORDER BY amount DESC, service NULLS FIRST, usage_type NULLS FIRST)
