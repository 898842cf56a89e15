SELECT post_id, feed, timezone('UTC', received_at) AS received_at,
       regexp_replace(raw_text, '[\r\n]+', ' ', 'g') AS flat_text,
       regexp_replace(raw_text, '[\r\n,]+', ' ', 'g') AS flat_geo_text
FROM post_feed
