SELECT count(*) AS n_lines FROM geo_lines
