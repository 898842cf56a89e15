WITH sel AS (
    SELECT timezone('UTC', cycle) AS cycle, lat, lon, variable, value FROM weather_grid
    WHERE variable IN ('Pressure_surface', 'Temperature_surface', 'Relative_humidity_height_above_ground')
),
span AS (SELECT min(timezone('UTC', cycle)) AS lo, max(timezone('UTC', cycle)) AS hi FROM weather_grid),
cycles AS (SELECT unnest(generate_series(lo, hi, INTERVAL 6 HOUR)) AS cycle FROM span),
vars AS (SELECT * FROM (VALUES ('Pressure_surface'), ('Temperature_surface'), ('Relative_humidity_height_above_ground')) v(variable)),
points AS (
    SELECT cycle, variable, lat, lon, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null,
           count(DISTINCT value) AS n_values
    FROM sel GROUP BY 1, 2, 3, 4
),
whole AS (SELECT cycle, variable, count(*) AS n_whole FROM (SELECT DISTINCT * FROM sel) GROUP BY 1, 2),
stats AS (
    SELECT p.cycle, p.variable, sum(n) AS n_rows, count(*) AS n_points, sum(n_null) AS n_null,
           count(*) FILTER (WHERE n_values >= 2) AS n_conflicts
    FROM points p GROUP BY 1, 2
)
SELECT c.cycle, v.variable, coalesce(s.n_rows, 0)::BIGINT AS n_rows, coalesce(s.n_points, 0)::BIGINT AS n_points,
       coalesce(s.n_null, 0)::BIGINT AS n_null, coalesce(s.n_rows - w.n_whole, 0)::BIGINT AS n_repeated,
       coalesce(s.n_conflicts, 0)::BIGINT AS n_conflicts
FROM cycles c CROSS JOIN vars v
LEFT JOIN stats s ON s.cycle = c.cycle AND s.variable = v.variable
LEFT JOIN whole w ON w.cycle = c.cycle AND w.variable = v.variable
