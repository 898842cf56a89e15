WITH pts AS (
    SELECT row_no, cycle, polarity, trunc((6370997.0 * cos(radians(9.0))) * (ln(tan(pi() / 4 + radians(lat) / 2)) - ln(tan(pi() / 4 + radians(33.0) / 2))) / 100000)::INTEGER AS cell_y, trunc((6370997.0 * cos(radians(9.0))) * radians(lon + 27) / 100000)::INTEGER AS cell_x
    FROM happiness_points
    WHERE lat > -90 AND lat < 90 AND lon IS NOT NULL AND cycle IS NOT NULL AND polarity IS NOT NULL
),
kept AS (SELECT * FROM pts WHERE cell_x BETWEEN 0 AND 78 AND cell_y BETWEEN 0 AND 80),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cycle, cell_y, cell_x ORDER BY row_no DESC) AS j FROM kept)
SELECT cycle, cell_y, cell_x, count(*) AS n_points, sum(polarity * pow(2.0, -j)) AS level FROM ranked GROUP BY 1, 2, 3
