SELECT make_timestamp((created_ms - (((created_ms % 21600000) + 21600000) % 21600000)) * 1000) AS cycle, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_ms > 3600000) AS n_late_1h,
       count(*) FILTER (WHERE delay_ms > 86400000) AS n_late_1d,
       max(delay_ms) AS max_delay_ms
FROM (SELECT created_ms, epoch_us(received_at) // 1000 - created_ms AS delay_ms FROM post_feed
      WHERE created_ms IS NOT NULL AND received_at IS NOT NULL)
GROUP BY 1
