WITH rated AS (
  SELECT *, CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS year
  FROM {{lexicon_ratings}}
), long AS (
  SELECT * FROM (SELECT review_id, asin, overall, year, np, fso, fals, mo, sflam, ms, mss FROM rated WHERE year IS NOT NULL)
  UNPIVOT INCLUDE NULLS (predicted FOR strategy IN (np, fso, fals, mo, sflam, ms, mss))
), prod AS (
  SELECT strategy, year, asin, ROUND2_MEAN(overall) AS avg_overall,
         ROUND2_MEAN(predicted) AS avg_predicted
  FROM long GROUP BY strategy, year, asin HAVING count(predicted) > 0)
SELECT strategy, year, count(*) AS n_products,
       sqrt(avg((avg_overall - avg_predicted) * (avg_overall - avg_predicted))) AS rmse,
       avg(abs(avg_overall - avg_predicted)) AS mae
FROM prod GROUP BY strategy, year
