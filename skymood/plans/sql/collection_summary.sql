WITH d AS (SELECT CAST(timezone('UTC', batch_time) AS DATE) AS day, regexp_replace(regexp_replace(line, '^RT', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM emo_lines),
u AS (SELECT DISTINCT day, text FROM d WHERE text IS NOT NULL),
c AS (SELECT day, regexp_matches(text, ':positive_pattern') AS pos, regexp_matches(text, ':negative_pattern') AS neg FROM u)
SELECT l.day, l.n_lines, coalesce(x.n_distinct, 0) AS n_distinct, coalesce(x.n_positive, 0) AS n_positive, coalesce(x.n_negative, 0) AS n_negative
FROM (SELECT day, count(*) AS n_lines FROM d GROUP BY day) l
LEFT JOIN (SELECT day, count(*) AS n_distinct, count(*) FILTER (WHERE pos AND NOT neg) AS n_positive,
                  count(*) FILTER (WHERE neg AND NOT pos) AS n_negative FROM c GROUP BY day) x USING (day)
