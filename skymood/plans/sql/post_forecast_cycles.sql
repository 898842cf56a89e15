SELECT post_id, feed, timezone('UTC', received_at) AS received_at, make_timestamp((created_ms - (((created_ms % 21600000) + 21600000) % 21600000)) * 1000) AS cycle,
       strftime(make_timestamp((created_ms - (((created_ms % 21600000) + 21600000) % 21600000)) * 1000), '%Y%m%d%H') AS cycle_key
FROM post_feed WHERE created_ms IS NOT NULL
