SELECT timezone('UTC', batch_time) AS batch_time, line, regexp_replace(regexp_replace(line, '^RT', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped FROM emo_lines
