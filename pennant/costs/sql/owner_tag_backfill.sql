-- Days with unowned lines, each with the commonest owner of the latest tagged day within 30.
WITH lines AS (
    SELECT *, regexp_matches(coalesce(owner, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') AS owned
    FROM billing_lines
    WHERE usage_date IS NOT NULL AND regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
      AND regexp_matches(coalesce(env, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]')
),
unowned AS (
    SELECT app, env, usage_date, count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM lines WHERE NOT owned GROUP BY ALL
),
votes AS (SELECT app, env, usage_date, owner, count(*) AS n FROM lines WHERE owned GROUP BY ALL)
SELECT u.*, max(v.usage_date) AS source_date, first(owner ORDER BY v.usage_date DESC, n DESC, owner) AS proposed_owner
FROM unowned u LEFT JOIN votes v ON v.app = u.app AND v.env = u.env AND u.usage_date - v.usage_date BETWEEN 0 AND 30
GROUP BY ALL
