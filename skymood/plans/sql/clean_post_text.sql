SELECT post_id, feed, timezone('UTC', received_at) AS received_at,
       trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(raw_text), 'https?://[^ \t\n\x0B\f\r]*', 'URL', 'g'), '(^|[^\pL\p{Nd}_])@[A-Za-z0-9_]*', '\1USERNAME', 'g'), 'aa+', 'aa', 'g'), 'bb+', 'bb', 'g'), 'cc+', 'cc', 'g'), 'dd+', 'dd', 'g'), 'ee+', 'ee', 'g'), 'ff+', 'ff', 'g'), 'gg+', 'gg', 'g'), 'hh+', 'hh', 'g'), 'ii+', 'ii', 'g'), 'jj+', 'jj', 'g'), 'kk+', 'kk', 'g'), 'll+', 'll', 'g'), 'mm+', 'mm', 'g'), 'nn+', 'nn', 'g'), 'oo+', 'oo', 'g'), 'pp+', 'pp', 'g'), 'qq+', 'qq', 'g'), 'rr+', 'rr', 'g'), 'ss+', 'ss', 'g'), 'tt+', 'tt', 'g'), 'uu+', 'uu', 'g'), 'vv+', 'vv', 'g'), 'ww+', 'ww', 'g'), 'xx+', 'xx', 'g'), 'yy+', 'yy', 'g'), 'zz+', 'zz', 'g'), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean
FROM post_feed
