WITH parsed AS (
    SELECT line, len(p) AS n, CASE WHEN regexp_full_match(coalesce(p[1], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(coalesce(p[2], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(coalesce(p[3], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(p[3] AS BIGINT) END AS created_ms, p[4] AS raw_text
    FROM (SELECT line, string_split(line, ',') AS p FROM (SELECT DISTINCT line FROM geo_lines))
),
good AS (SELECT lat, lon, created_ms, raw_text FROM parsed WHERE n >= 4 AND lat IS NOT NULL AND lon IS NOT NULL AND created_ms IS NOT NULL)
SELECT p.line, CASE WHEN n < 4 THEN 'too_few_fields' WHEN lat IS NULL THEN 'bad_lat' WHEN lon IS NULL THEN 'bad_lon' ELSE 'bad_time' END AS reason,
       c.n_rows
FROM parsed p JOIN (SELECT line, count(*) AS n_rows FROM geo_lines GROUP BY line) c ON p.line = c.line
WHERE NOT (n >= 4 AND lat IS NOT NULL AND lon IS NOT NULL AND created_ms IS NOT NULL)
