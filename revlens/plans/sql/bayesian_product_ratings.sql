WITH p AS (SELECT asin, count(np) AS n_reviews, sum(np) AS s FROM {{lexicon_ratings}} WHERE np IS NOT NULL GROUP BY asin),
     prior AS (SELECT sum(s) / sum(n_reviews) AS m, sum(n_reviews) / count(*) AS c FROM p)
SELECT asin, n_reviews, floor((c * m + s) / (c + n_reviews) * 100.0 + 0.5) / 100.0 AS adjusted,
       m AS prior_mean, c AS prior_weight
FROM p, prior
