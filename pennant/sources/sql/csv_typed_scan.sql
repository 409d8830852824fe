-- Every delivered batting record, typed by position.
SELECT nullif(f[1], '') AS playerid,
       try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS INT) AS yearid,
       try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS INT) AS stint,
       nullif(f[4], '') AS teamid,
       nullif(f[5], '') AS lgid,
       try_cast(regexp_extract(f[6], '^[+-]?\d+$') AS INT) AS g,
       try_cast(regexp_extract(f[7], '^[+-]?\d+$') AS INT) AS ab,
       try_cast(regexp_extract(f[8], '^[+-]?\d+$') AS INT) AS r,
       try_cast(regexp_extract(f[9], '^[+-]?\d+$') AS INT) AS h,
       try_cast(regexp_extract(f[10], '^[+-]?\d+$') AS INT) AS doubles,
       try_cast(regexp_extract(f[11], '^[+-]?\d+$') AS INT) AS triples,
       try_cast(regexp_extract(f[12], '^[+-]?\d+$') AS INT) AS hr,
       try_cast(regexp_extract(f[13], '^[+-]?\d+$') AS INT) AS rbi,
       try_cast(regexp_extract(f[14], '^[+-]?\d+$') AS INT) AS sb,
       try_cast(regexp_extract(f[15], '^[+-]?\d+$') AS INT) AS cs,
       try_cast(regexp_extract(f[16], '^[+-]?\d+$') AS INT) AS bb,
       try_cast(regexp_extract(f[17], '^[+-]?\d+$') AS INT) AS so,
       try_cast(regexp_extract(f[18], '^[+-]?\d+$') AS INT) AS ibb,
       try_cast(regexp_extract(f[19], '^[+-]?\d+$') AS INT) AS hbp,
       try_cast(regexp_extract(f[20], '^[+-]?\d+$') AS INT) AS sh,
       try_cast(regexp_extract(f[21], '^[+-]?\d+$') AS INT) AS sf,
       try_cast(regexp_extract(f[22], '^[+-]?\d+$') AS INT) AS gidp
FROM {{sources/delivered_records}} WHERE dataset = 'Batting'
