WITH pf AS (SELECT DISTINCT post_id, feed FROM post_feed WHERE feed IS NOT NULL),
feeds AS (SELECT DISTINCT feed FROM pf),
pairs AS (SELECT a.feed AS feed_a, b.feed AS feed_b FROM feeds a JOIN feeds b ON a.feed < b.feed),
shared AS (SELECT x.feed AS feed_a, y.feed AS feed_b, count(*) AS n
           FROM pf x JOIN pf y ON x.post_id = y.post_id AND x.feed < y.feed GROUP BY 1, 2)
SELECT p.feed_a, p.feed_b, coalesce(s.n, 0)::BIGINT AS shared_posts
FROM pairs p LEFT JOIN shared s ON p.feed_a = s.feed_a AND p.feed_b = s.feed_b
