WITH rated AS (
  SELECT c.asin, c.overall, m.np AS predicted
  FROM {{cleaned}} c LEFT JOIN {{model_ratings}} m ON m.review_id = c.review_id)
SELECT 'np' AS strategy, count(*) AS n_products,
       sqrt(avg((avg_overall - avg_predicted) * (avg_overall - avg_predicted))) AS rmse,
       avg(abs(avg_overall - avg_predicted)) AS mae
FROM (SELECT asin, ROUND2_MEAN(overall) AS avg_overall,
             ROUND2_MEAN(predicted) AS avg_predicted
      FROM rated GROUP BY asin HAVING count(predicted) > 0)
