WITH kept AS (
  SELECT post_id, user_id, feed, received_at, row_number() OVER (PARTITION BY post_id ORDER BY received_at, feed) AS place
  FROM post_feed WHERE post_id IS NOT NULL AND created_ms IS NOT NULL AND raw_text IS NOT NULL),
cleaned AS (SELECT DISTINCT post_id, feed, received_at, clean FROM :query(clean_post_text)),
posts AS (
  SELECT user_id, trim(regexp_replace(regexp_replace(clean, '[0-9]', '', 'g'), ' +', ' ', 'g')) AS pattern
  FROM kept JOIN cleaned USING (post_id, feed, received_at) WHERE place = 1),
counts AS (SELECT user_id, pattern, count(*) AS n FROM posts GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, pattern) AS place FROM counts WHERE pattern <> ''),
accounts AS (SELECT user_id, sum(n)::BIGINT AS n_posts FROM counts GROUP BY 1)
SELECT user_id, n_posts, pattern, n AS n_pattern_posts FROM accounts JOIN ranked USING (user_id)
WHERE place = 1 AND n_posts >= 20 AND 2 * n >= n_posts
