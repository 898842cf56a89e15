WITH obs AS (
    SELECT CASE WHEN regexp_full_match(coalesce(p[1], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS polarity, CASE WHEN regexp_full_match(coalesce(p[2], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS temperature, CASE WHEN regexp_full_match(coalesce(p[3], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS pressure, CASE WHEN regexp_full_match(coalesce(p[4], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS humidity, len(p) AS n
    FROM (SELECT string_split(value, ',') AS p FROM observations WHERE value IS NOT NULL)
),
valid AS (SELECT polarity, temperature, pressure, humidity FROM obs
          WHERE n = 4 AND polarity IS NOT NULL AND temperature IS NOT NULL AND pressure IS NOT NULL AND humidity IS NOT NULL)
SELECT * FROM valid
