WITH terms AS (
  SELECT token AS term, sum(n_occurrences)::BIGINT AS n FROM :query(token_counts_by_label)
  WHERE regexp_full_match(token, '[a-z]+') GROUP BY 1),
pairs AS (
  SELECT t.term, t.n AS n_occurrences, w.term AS correction, w.n AS correction_occurrences,
         row_number() OVER (PARTITION BY t.term ORDER BY w.n DESC, w.term) AS place
  FROM terms t JOIN terms w ON w.n >= 10 * t.n AND levenshtein(t.term, w.term) = 1
  WHERE length(t.term) >= 4)
SELECT term, n_occurrences, correction, correction_occurrences FROM pairs WHERE place = 1
