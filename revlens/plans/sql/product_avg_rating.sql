SELECT asin, count(np) AS n_rated, ROUND2_MEAN(np) AS avg_predicted
FROM {{lexicon_ratings}} GROUP BY asin HAVING count(np) > 0
