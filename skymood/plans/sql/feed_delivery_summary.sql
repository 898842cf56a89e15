WITH fp AS (SELECT DISTINCT feed, post_id FROM post_feed),
nvals AS (SELECT post_id, count(*) AS k FROM fp GROUP BY post_id)
SELECT f.feed, f.n_rows, f.n_posts, coalesce(e.n_exclusive, 0)::BIGINT AS n_exclusive, (f.n_rows - f.n_distinct)::BIGINT AS n_repeated_rows
FROM (SELECT feed, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM post_feed p2 WHERE p2.feed IS NOT DISTINCT FROM p1.feed)) AS n_distinct
      FROM post_feed p1 GROUP BY feed) f
LEFT JOIN (SELECT fp.feed, count(*) AS n_exclusive FROM fp JOIN nvals USING (post_id) WHERE k = 1 GROUP BY fp.feed) e
  ON f.feed IS NOT DISTINCT FROM e.feed
