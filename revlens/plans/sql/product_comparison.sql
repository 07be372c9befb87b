SELECT asin, ROUND2_MEAN(overall) AS avg_overall,
       ROUND2_MEAN(np) AS avg_predicted
FROM {{lexicon_ratings}} GROUP BY asin HAVING count(np) > 0
