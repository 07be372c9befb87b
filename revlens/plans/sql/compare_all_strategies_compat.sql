WITH lab AS (
  SELECT review_id, CAST(count(*) AS INTEGER) AS n,
         list(CASE label WHEN 'Strongly Positive' THEN 5 WHEN 'Positive' THEN 4 WHEN 'Neutral' THEN 3
                         WHEN 'Negative' THEN 2 ELSE 1 END ORDER BY pos) AS s
  FROM {{latest_labels}} GROUP BY review_id
), r AS (
  SELECT c.asin, c.overall, l.n,
         CAST(list_sum(s) AS DOUBLE) / l.n AS np,
         CAST(s[1] AS DOUBLE) AS fso,
         (s[1] + s[l.n]) / CAST(2.0 AS DOUBLE) AS fals,
         CASE WHEN l.n >= 3 THEN CAST(list_sum(s) - s[1] - s[l.n] AS DOUBLE) / (l.n - 2)
              WHEN l.n = 2 THEN CAST('NaN' AS DOUBLE) ELSE CAST('-0.0' AS DOUBLE) END AS mo,
         floor((CAST(0.65 AS DOUBLE) * (s[1] + s[l.n])
                + CAST(0.35 AS DOUBLE) * CAST(CASE WHEN l.n >= 2 THEN list_sum(s) - s[1] - s[l.n] ELSE 0 END AS DOUBLE)) / l.n
               * CAST(100.0 AS DOUBLE) + CAST(0.5 AS DOUBLE)) / CAST(100.0 AS DOUBLE) AS sflam,
         CAST(list_max(s) AS DOUBLE) AS ms,
         CAST(0.8 AS DOUBLE) * list_max(s)
           + CAST(0.2 AS DOUBLE) * CAST(list_sum(s) - s[l.n]
               - CASE WHEN l.n >= 2 AND list_max(s[1:l.n-1]) = list_max(s) THEN list_max(s) ELSE 0 END AS DOUBLE) / l.n AS mss
  FROM {{cleaned}} c JOIN lab l ON l.review_id = c.review_id
), long AS (
  SELECT *, CASE WHEN isnan(predicted) THEN 0.0 ELSE predicted END AS pz
  FROM (SELECT * FROM r UNPIVOT INCLUDE NULLS (predicted FOR strategy IN (np, fso, fals, mo, sflam, ms, mss)))
), prod AS (
  SELECT strategy, asin, ROUND2_MEAN(overall) AS avg_overall,
         CASE WHEN bool_or(isnan(predicted)) THEN 0.0
              ELSE ROUND2_MEAN(pz) END AS avg_predicted
  FROM long GROUP BY strategy, asin)
SELECT strategy, count(*) AS n_products,
       sqrt(avg((avg_overall - avg_predicted) * (avg_overall - avg_predicted))) AS rmse,
       avg(abs(avg_overall - avg_predicted)) AS mae
FROM prod GROUP BY strategy
