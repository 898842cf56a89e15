WITH parsed AS (
    SELECT line, len(p) AS n, CASE WHEN regexp_full_match(coalesce(p[1], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(coalesce(p[2], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(coalesce(p[3], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(p[3] AS BIGINT) END AS created_ms, p[4] AS raw_text
    FROM (SELECT line, string_split(line, ',') AS p FROM (SELECT DISTINCT line FROM geo_lines))
),
good AS (SELECT lat, lon, created_ms, raw_text FROM parsed WHERE n >= 4 AND lat IS NOT NULL AND lon IS NOT NULL AND created_ms IS NOT NULL), grid AS (
    SELECT timezone('UTC', cycle) AS cycle, lat, CASE WHEN lon >= 180 THEN lon - 360 ELSE lon END AS lon,
           max(value) FILTER (WHERE variable = 'Pressure_surface') AS pressure,
           max(value) FILTER (WHERE variable = 'Temperature_surface') AS temperature,
           max(value) FILTER (WHERE variable = 'Relative_humidity_height_above_ground') AS humidity
    FROM weather_grid
    WHERE variable IN ('Pressure_surface', 'Temperature_surface', 'Relative_humidity_height_above_ground')
    GROUP BY 1, 2, 3
)
SELECT w.lat, w.lon, w.created_ms, g.temperature, g.pressure, g.humidity
FROM good w LEFT JOIN grid g
  ON g.cycle = make_timestamp((w.created_ms - (((w.created_ms % 21600000) + 21600000) % 21600000)) * 1000) AND g.lat = floor(w.lat + 0.5) AND g.lon = floor(w.lon + 0.5)
