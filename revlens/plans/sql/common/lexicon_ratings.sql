SELECT review_id, asin, overall, reviewerID, reviewTime, n,
       CAST(total AS DOUBLE) / n AS np,
       CAST(first AS DOUBLE) AS fso,
       (first + last) / CAST(2.0 AS DOUBLE) AS fals,
       CASE WHEN n >= 3 THEN CAST(total - first - last AS DOUBLE) / (n - 2) END AS mo,
       floor((CAST(0.65 AS DOUBLE) * (first + last)
              + CAST(0.35 AS DOUBLE) * CAST(CASE WHEN n >= 2 THEN total - first - last ELSE 0 END AS DOUBLE)) / n
             * CAST(100.0 AS DOUBLE) + CAST(0.5 AS DOUBLE)) / CAST(100.0 AS DOUBLE) AS sflam,
       CAST(mx AS DOUBLE) AS ms,
       CAST(0.8 AS DOUBLE) * mx
         + CAST(0.2 AS DOUBLE) * CAST(total - last - CASE WHEN head_mx = mx THEN mx ELSE 0 END AS DOUBLE) / n AS mss
FROM (SELECT review_id, asin, overall, reviewerID, reviewTime, n,
             CAST(sum(score) AS BIGINT) AS total,
             max(score) FILTER (WHERE pos = 0) AS first,
             max(score) FILTER (WHERE pos = n - 1) AS last,
             max(score) AS mx,
             max(score) FILTER (WHERE pos < n - 1) AS head_mx
      FROM {{lexicon_scores}}
      GROUP BY review_id, asin, overall, reviewerID, reviewTime, n)
