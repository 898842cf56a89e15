WITH raw AS (SELECT line_no, source, line, string_split(line, '","') AS r FROM corpus_lines),
trimmed AS (SELECT *, CASE WHEN len(list_filter(r, lambda x: x <> '')) = 0 THEN []
                          ELSE r[1:len(r) - coalesce(list_position(list_transform(list_reverse(r), lambda x: x <> ''), true), 1) + 1] END AS t
            FROM raw),
pieces AS (SELECT line_no, source, contains(line, '","') AS has_sep, list_transform(t, lambda x: replace(x, '"', '')) AS p FROM trimmed),
checked AS (SELECT line_no, source, has_sep, len(p) AS n, len(list_filter(p, lambda x: x = '')) > 0 AS has_empty,
                   CASE WHEN regexp_full_match(coalesce(p[1], ''), '^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$') AND isfinite(TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS sentiment, p[6] AS raw_text FROM pieces)
SELECT line_no, source, CASE WHEN NOT has_sep THEN 'no_separator' WHEN n < 6 THEN 'too_few_fields'
                             WHEN has_empty THEN 'empty_field' ELSE 'bad_sentiment' END AS reason
FROM checked WHERE NOT (has_sep AND n >= 6 AND NOT has_empty AND sentiment IS NOT NULL)
