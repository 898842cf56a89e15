WITH corpus AS (
SELECT raw_text, CASE WHEN pos THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT raw_text, regexp_matches(raw_text, ':positive_pattern') AS pos, regexp_matches(raw_text, ':negative_pattern') AS neg
      FROM (SELECT DISTINCT regexp_replace(regexp_replace(line, '^RT', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw_text FROM emo_lines) WHERE raw_text IS NOT NULL)
WHERE pos <> neg
),
toks AS (SELECT raw_text, label, unnest(list_filter(string_split(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(raw_text, '')), 'https?://[^ \t\n\x0B\f\r]*', 'URL', 'g'), '(^|[^\pL\p{Nd}_])@[A-Za-z0-9_]*', '\1USERNAME', 'g'), 'aa+', 'aa', 'g'), 'bb+', 'bb', 'g'), 'cc+', 'cc', 'g'), 'dd+', 'dd', 'g'), 'ee+', 'ee', 'g'), 'ff+', 'ff', 'g'), 'gg+', 'gg', 'g'), 'hh+', 'hh', 'g'), 'ii+', 'ii', 'g'), 'jj+', 'jj', 'g'), 'kk+', 'kk', 'g'), 'll+', 'll', 'g'), 'mm+', 'mm', 'g'), 'nn+', 'nn', 'g'), 'oo+', 'oo', 'g'), 'pp+', 'pp', 'g'), 'qq+', 'qq', 'g'), 'rr+', 'rr', 'g'), 'ss+', 'ss', 'g'), 'tt+', 'tt', 'g'), 'uu+', 'uu', 'g'), 'vv+', 'vv', 'g'), 'ww+', 'ww', 'g'), 'xx+', 'xx', 'g'), 'yy+', 'yy', 'g'), 'zz+', 'zz', 'g'), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')), ' '), lambda t: lower(t) NOT IN (:stop_words))) AS token FROM corpus),
per_text AS (SELECT raw_text, label, token, count(*) AS occ FROM toks GROUP BY 1, 2, 3),
tc AS (SELECT label, token, sum(occ) AS n FROM per_text GROUP BY 1, 2),
vocab AS (SELECT DISTINCT token FROM tc),
labels AS (SELECT * FROM (VALUES (0.0), (1.0)) AS l(label)),
stats AS (SELECT l.label,
                 (SELECT count(*) FROM corpus c WHERE c.label = l.label) AS n_c,
                 (SELECT coalesce(sum(n), 0) FROM tc WHERE tc.label = l.label) AS t_c
          FROM labels l)
SELECT s.label, v.token,
       ln((s.n_c + 0.5) / ((SELECT count(*) FROM corpus) + 2 * 0.5)) AS log_prior,
       ln((coalesce(tc.n, 0) + 0.5) / (s.t_c + (SELECT count(*) FROM vocab) * 0.5)) AS log_likelihood
FROM vocab v CROSS JOIN stats s LEFT JOIN tc ON tc.label = s.label AND tc.token = v.token
