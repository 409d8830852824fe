-- Tag values that differ from a commoner one only in case or outer white space.
WITH tagged AS (
    SELECT unnest(['App', 'Env', 'Owner', 'CostCenter']) AS tag, unnest([app, env, owner, costcenter]) AS found, amount
    FROM billing_lines
), spellings AS (
    SELECT tag, found, count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           lower(regexp_replace(found, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')) AS plain
    FROM tagged
    GROUP BY tag, found
)
SELECT tag, found, first(found) OVER (PARTITION BY tag, plain ORDER BY n_lines DESC, found) AS usual, n_lines, amount
FROM spellings
WHERE plain != ''
QUALIFY found != usual
