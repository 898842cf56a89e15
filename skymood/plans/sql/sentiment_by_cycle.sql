SELECT cycle, count(*) AS n_points, avg(polarity) AS mean_polarity,
       avg(CASE WHEN polarity > 0.5 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM happiness_points WHERE cycle IS NOT NULL AND polarity IS NOT NULL GROUP BY cycle
