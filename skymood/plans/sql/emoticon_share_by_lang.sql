WITH firsts AS (
    SELECT post_id, arg_min(lang, (received_at, feed)) AS lang, arg_min(raw_text, (received_at, feed)) AS raw_text
    FROM (SELECT * FROM post_feed WHERE post_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, feed NULLS FIRST) = 1)
    GROUP BY post_id),
cls AS (SELECT lang, coalesce(regexp_matches(raw_text, ':positive_pattern'), false) AS pos,
               coalesce(regexp_matches(raw_text, ':negative_pattern'), false) AS neg FROM firsts)
SELECT lang, count(*) AS n_posts, count(*) FILTER (WHERE pos AND NOT neg) AS n_positive,
       count(*) FILTER (WHERE neg AND NOT pos) AS n_negative, count(*) FILTER (WHERE pos AND neg) AS n_mixed,
       count(*) FILTER (WHERE NOT pos AND NOT neg) AS n_none
FROM cls GROUP BY lang
