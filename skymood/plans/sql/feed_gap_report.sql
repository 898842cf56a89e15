WITH rows AS (SELECT DISTINCT feed, post_id, epoch_us(received_at) // 60000000 AS minute FROM post_feed),
feeds AS (SELECT DISTINCT feed FROM rows),
minutes AS (SELECT unnest(range(min(minute) // 60 * 60, (max(minute) // 60 + 1) * 60)) AS minute FROM rows),
silent AS (SELECT feed, minute FROM feeds, minutes EXCEPT SELECT feed, minute FROM rows),
missed AS (
  SELECT s.feed, s.minute // 60 AS hour, count(DISTINCT r.post_id) AS missed_posts
  FROM silent s JOIN rows r USING (minute)
  WHERE (s.feed, r.post_id) NOT IN (SELECT (feed, post_id) FROM rows) GROUP BY 1, 2),
quiet AS (SELECT feed, minute // 60 AS hour, count(*) AS n FROM silent GROUP BY 1, 2),
hours AS (SELECT DISTINCT feed, minute // 60 AS hour FROM feeds, minutes)
SELECT h.feed, to_timestamp(h.hour * 3600) AS hour, coalesce(q.n, 0)::INT AS silent_minutes, coalesce(m.missed_posts, 0) AS missed_posts
FROM hours h LEFT JOIN quiet q ON q.feed = h.feed AND q.hour = h.hour LEFT JOIN missed m ON m.feed = h.feed AND m.hour = h.hour
