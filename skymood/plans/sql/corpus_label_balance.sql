WITH raw AS (SELECT line_no, source, line, string_split(line, '","') AS r FROM corpus_lines),
trimmed AS (SELECT *, CASE WHEN len(list_filter(r, lambda x: x <> '')) = 0 THEN []
                          ELSE r[1:len(r) - coalesce(list_position(list_transform(list_reverse(r), lambda x: x <> ''), true), 1) + 1] END AS t
            FROM raw),
pieces AS (SELECT line_no, source, contains(line, '","') AS has_sep, list_transform(t, lambda x: replace(x, '"', '')) AS p FROM trimmed),
checked AS (SELECT line_no, source, has_sep, len(p) AS n, len(list_filter(p, lambda x: x = '')) > 0 AS has_empty,
                   CASE WHEN regexp_full_match(coalesce(p[1], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS sentiment, p[6] AS raw_text FROM pieces),
lab AS (SELECT source AS corpus, sentiment / 4 AS label FROM checked
        WHERE has_sep AND n >= 6 AND NOT has_empty AND sentiment IS NOT NULL AND sentiment <> 2),
emo AS (SELECT 'emoticon' AS corpus, CASE WHEN pos THEN 1.0 ELSE 0.0 END AS label
        FROM (SELECT regexp_matches(t, ':positive_pattern') AS pos, regexp_matches(t, ':negative_pattern') AS neg
              FROM (SELECT DISTINCT regexp_replace(regexp_replace(line, '^RT', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM emo_lines) WHERE t IS NOT NULL) WHERE pos <> neg),
c AS (SELECT corpus, label, count(*) AS n_rows FROM (SELECT * FROM lab UNION ALL SELECT * FROM emo) GROUP BY 1, 2)
SELECT corpus, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY corpus) AS share FROM c
