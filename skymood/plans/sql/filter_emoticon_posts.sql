SELECT post_id, feed, timezone('UTC', received_at) AS received_at FROM post_feed
WHERE regexp_matches(raw_text, ':all_terms_pattern')
