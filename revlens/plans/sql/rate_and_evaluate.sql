SELECT 'np' AS strategy, count(*) AS n_products,
       sqrt(avg((avg_overall - avg_predicted) * (avg_overall - avg_predicted))) AS rmse,
       avg(abs(avg_overall - avg_predicted)) AS mae
FROM (SELECT asin, ROUND2_MEAN(overall) AS avg_overall,
             ROUND2_MEAN(np) AS avg_predicted
      FROM {{lexicon_ratings}} GROUP BY asin HAVING count(np) > 0)
