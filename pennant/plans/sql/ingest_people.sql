-- The delivered people records that have a player id, typed.
SELECT nullif(f[1], '') AS playerid,
       try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS INT) AS birthyear,
       try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS INT) AS birthmonth,
       try_cast(regexp_extract(f[4], '^[+-]?\d+$') AS INT) AS birthday,
       nullif(f[5], '') AS birthcountry,
       nullif(f[6], '') AS birthstate,
       nullif(f[7], '') AS birthcity,
       try_cast(regexp_extract(f[8], '^[+-]?\d+$') AS INT) AS deathyear,
       try_cast(regexp_extract(f[9], '^[+-]?\d+$') AS INT) AS deathmonth,
       try_cast(regexp_extract(f[10], '^[+-]?\d+$') AS INT) AS deathday,
       nullif(f[11], '') AS deathcountry,
       nullif(f[12], '') AS deathstate,
       nullif(f[13], '') AS deathcity,
       nullif(f[14], '') AS namefirst,
       nullif(f[15], '') AS namelast,
       nullif(f[16], '') AS namegiven,
       try_cast(regexp_extract(f[17], '^[+-]?\d+$') AS INT) AS weight,
       try_cast(regexp_extract(f[18], '^[+-]?\d+$') AS INT) AS height,
       nullif(f[19], '') AS bats,
       nullif(f[20], '') AS throws,
       nullif(f[21], '') AS debut,
       nullif(f[22], '') AS finalgame,
       nullif(f[23], '') AS retroid,
       nullif(f[24], '') AS bbrefid
FROM {{sources/delivered_records}} WHERE dataset = 'People' AND f[1] <> ''
