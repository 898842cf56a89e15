WITH parsed AS (
    SELECT line, len(p) AS n, CASE WHEN regexp_full_match(coalesce(p[1], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(coalesce(p[2], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(coalesce(p[3], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(p[3] AS BIGINT) END AS created_ms, p[4] AS raw_text
    FROM (SELECT line, string_split(line, ',') AS p FROM (SELECT DISTINCT line FROM geo_lines))
),
good AS (SELECT lat, lon, created_ms, raw_text FROM parsed WHERE n >= 4 AND lat IS NOT NULL AND lon IS NOT NULL AND created_ms IS NOT NULL),
c AS (SELECT strftime(make_timestamp((created_ms - (((created_ms % 21600000) + 21600000) % 21600000)) * 1000), '%Y%m%d%H') AS cycle, trunc((6370997.0 * cos(radians(9.0))) * (ln(tan(pi() / 4 + radians(lat) / 2)) - ln(tan(pi() / 4 + radians(33.0) / 2))) / 100000)::INTEGER AS cell_y, trunc((6370997.0 * cos(radians(9.0))) * radians(lon + 27) / 100000)::INTEGER AS cell_x
      FROM good WHERE lat > -90 AND lat < 90)
SELECT cycle, cell_y, cell_x, count(*) AS n_posts FROM c
WHERE cell_x BETWEEN 0 AND 78 AND cell_y BETWEEN 0 AND 80 GROUP BY 1, 2, 3
