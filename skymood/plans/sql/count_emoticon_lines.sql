SELECT count(*) AS n_lines FROM emo_lines
