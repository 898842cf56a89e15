SELECT post_id, feed, received_at, CASE WHEN pos THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT post_id, feed, timezone('UTC', received_at) AS received_at,
             regexp_matches(raw_text, ':positive_pattern') AS pos,
             regexp_matches(raw_text, ':negative_pattern') AS neg
      FROM post_feed WHERE raw_text IS NOT NULL)
WHERE pos <> neg
