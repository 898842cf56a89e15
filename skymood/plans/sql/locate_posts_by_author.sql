WITH authors AS (
  SELECT post_id, user_id, row_number() OVER (PARTITION BY post_id ORDER BY received_at, feed) AS place
  FROM post_feed WHERE post_id IS NOT NULL AND created_ms IS NOT NULL AND raw_text IS NOT NULL),
posts AS (SELECT p.post_id, p.created_ms, p.lat, p.lon, a.user_id FROM :query(land_post_feed) p JOIN authors a USING (post_id) WHERE place = 1),
pairs AS (
  SELECT t.post_id, s.post_id AS source_post_id, s.lat, s.lon, abs(t.created_ms - s.created_ms) AS gap_ms,
         row_number() OVER (PARTITION BY t.post_id ORDER BY abs(t.created_ms - s.created_ms), s.created_ms, s.post_id) AS place
  FROM posts t LEFT JOIN posts s ON s.user_id = t.user_id AND s.lat IS NOT NULL AND abs(t.created_ms - s.created_ms) <= 86400000
  WHERE t.lat IS NULL)
SELECT post_id, source_post_id, lat, lon, gap_ms FROM pairs WHERE place = 1
