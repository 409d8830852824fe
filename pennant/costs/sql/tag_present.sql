-- Lines and spend per combination of tags that hold more than white space.
SELECT regexp_matches(coalesce(app, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') AS has_app,
       regexp_matches(coalesce(env, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') AS has_env,
       regexp_matches(coalesce(owner, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') AS has_owner,
       regexp_matches(coalesce(costcenter, ''), '[^\s\pZ\x0b\x1c-\x1f\x85]') AS has_costcenter,
       count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM billing_lines GROUP BY ALL
