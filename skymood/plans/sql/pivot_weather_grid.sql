WITH grid AS (
    SELECT timezone('UTC', cycle) AS cycle, lat, CASE WHEN lon >= 180 THEN lon - 360 ELSE lon END AS lon,
           max(value) FILTER (WHERE variable = 'Pressure_surface') AS pressure,
           max(value) FILTER (WHERE variable = 'Temperature_surface') AS temperature,
           max(value) FILTER (WHERE variable = 'Relative_humidity_height_above_ground') AS humidity
    FROM weather_grid
    WHERE variable IN ('Pressure_surface', 'Temperature_surface', 'Relative_humidity_height_above_ground')
    GROUP BY 1, 2, 3
)
SELECT cycle, lat, lon, pressure, temperature, humidity FROM grid
