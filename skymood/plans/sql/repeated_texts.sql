SELECT text, count(*) AS n_lines, timezone('UTC', min(batch_time)) AS first_batch, timezone('UTC', max(batch_time)) AS last_batch
FROM (SELECT regexp_replace(regexp_replace(line, '^RT', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text, batch_time FROM emo_lines WHERE line IS NOT NULL)
GROUP BY text HAVING count(*) >= 2
