-- The cheapest commitment, found by trying 0 and every day's demand.
WITH billed AS (
    SELECT date_trunc('quarter', usage_date)::DATE AS quarter_start, split_part(usage_type[10:], '.', 1) AS family,
           usage_date, sum(amount) AS amount
    FROM billing_lines
    WHERE usage_date IS NOT NULL AND service = 'Compute' AND env = 'prod' AND usage_type LIKE 'OnDemand:%'
    GROUP BY ALL
),
calendar AS (
    SELECT *, unnest(range(quarter_start, quarter_start + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS usage_date
    FROM (SELECT DISTINCT quarter_start, family FROM billed)
),
days AS (
    SELECT quarter_start, family, greatest(amount, 0)::DECIMAL(28, 2) AS demand
    FROM calendar LEFT JOIN billed USING (quarter_start, family, usage_date)
),
offers(quarter_start, family, c) AS (FROM days UNION SELECT quarter_start, family, 0 FROM days)
SELECT quarter_start, family, c AS commitment, sum(demand)::DECIMAL(28, 2) AS on_demand_cost,
       sum(demand - 0.72 * c - greatest(demand - c, 0))::DOUBLE AS saving,
       sum(greatest(c - demand, 0))::DECIMAL(28, 2) AS unused
FROM offers JOIN days USING (quarter_start, family)
GROUP BY quarter_start, family, c
QUALIFY row_number() OVER (PARTITION BY quarter_start, family ORDER BY saving DESC, c) = 1
