WITH located AS (
    SELECT *,
        CASE WHEN geo IS NOT NULL AND geo.lat IS NOT NULL AND geo.lon IS NOT NULL THEN geo.lat
             WHEN len(ring) > 0 THEN list_reduce(list_transform(ring, lambda v: v.lat), lambda a, b: a + b) / len(ring) END AS lat,
        CASE WHEN geo IS NOT NULL AND geo.lat IS NOT NULL AND geo.lon IS NOT NULL THEN geo.lon
             WHEN len(ring) > 0 THEN list_reduce(list_transform(ring, lambda v: v.lon), lambda a, b: a + b) / len(ring) END AS lon,
        CASE WHEN geo IS NOT NULL AND geo.lat IS NOT NULL AND geo.lon IS NOT NULL THEN 'point'
             WHEN len(ring) > 0 THEN 'place' END AS located_by
    FROM (SELECT *, list_filter(place[1], lambda v: v IS NOT NULL AND v.lat IS NOT NULL AND v.lon IS NOT NULL) AS ring
          FROM post_feed)
)
SELECT post_id, feed, received_at, cell_y, cell_x, (cell_x BETWEEN 0 AND 78 AND cell_y BETWEEN 0 AND 80) AS in_map
FROM (SELECT post_id, feed, timezone('UTC', received_at) AS received_at, trunc((6370997.0 * cos(radians(9.0))) * (ln(tan(pi() / 4 + radians(lat) / 2)) - ln(tan(pi() / 4 + radians(33.0) / 2))) / 100000)::INTEGER AS cell_y, trunc((6370997.0 * cos(radians(9.0))) * radians(lon + 27) / 100000)::INTEGER AS cell_x
      FROM located WHERE lat > -90 AND lat < 90 AND lon IS NOT NULL)
