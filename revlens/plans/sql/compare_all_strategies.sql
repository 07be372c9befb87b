WITH long AS (
  SELECT * FROM {{lexicon_ratings}} UNPIVOT INCLUDE NULLS (predicted FOR strategy IN (np, fso, fals, mo, sflam, ms, mss))
), prod AS (
  SELECT strategy, asin, ROUND2_MEAN(overall) AS avg_overall,
         ROUND2_MEAN(predicted) AS avg_predicted
  FROM long GROUP BY strategy, asin HAVING count(predicted) > 0
), m AS (
  SELECT strategy, count(*) AS n_products,
         sqrt(avg((avg_overall - avg_predicted) * (avg_overall - avg_predicted))) AS rmse,
         avg(abs(avg_overall - avg_predicted)) AS mae
  FROM prod GROUP BY strategy)
SELECT CAST(row_number() OVER (ORDER BY rmse NULLS LAST, strategy) AS INTEGER) AS rank, strategy, n_products, rmse, mae
FROM m
