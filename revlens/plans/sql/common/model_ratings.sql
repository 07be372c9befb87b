SELECT review_id, n,
       CASE WHEN ok THEN CAST(list_sum(s) AS DOUBLE) / n END AS np,
       CASE WHEN ok THEN CAST(s[1] AS DOUBLE) END AS fso,
       CASE WHEN ok THEN (s[1] + s[n]) / CAST(2.0 AS DOUBLE) END AS fals,
       CASE WHEN ok AND n >= 3 THEN CAST(list_sum(s) - s[1] - s[n] AS DOUBLE) / (n - 2) END AS mo,
       CASE WHEN ok THEN floor((CAST(0.65 AS DOUBLE) * (s[1] + s[n])
              + CAST(0.35 AS DOUBLE) * CAST(CASE WHEN n >= 2 THEN list_sum(s) - s[1] - s[n] ELSE 0 END AS DOUBLE)) / n
             * CAST(100.0 AS DOUBLE) + CAST(0.5 AS DOUBLE)) / CAST(100.0 AS DOUBLE) END AS sflam,
       CASE WHEN ok THEN CAST(list_max(s) AS DOUBLE) END AS ms,
       CASE WHEN ok THEN CAST(0.8 AS DOUBLE) * list_max(s)
         + CAST(0.2 AS DOUBLE) * CAST(list_sum(s) - s[n]
             - CASE WHEN n >= 2 AND list_max(s[1:n-1]) = list_max(s) THEN list_max(s) ELSE 0 END AS DOUBLE) / n END AS mss
FROM (SELECT review_id, CAST(count(*) AS INTEGER) AS n, list(score ORDER BY pos) AS s,
             count(score) = count(*) AS ok
      FROM {{model_scores}} GROUP BY review_id)
