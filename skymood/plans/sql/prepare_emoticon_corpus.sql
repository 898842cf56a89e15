SELECT raw_text, CASE WHEN pos THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT raw_text, regexp_matches(raw_text, ':positive_pattern') AS pos, regexp_matches(raw_text, ':negative_pattern') AS neg
      FROM (SELECT DISTINCT regexp_replace(regexp_replace(line, '^RT', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw_text FROM emo_lines) WHERE raw_text IS NOT NULL)
WHERE pos <> neg
