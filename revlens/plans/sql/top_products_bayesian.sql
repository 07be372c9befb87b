WITH p AS (SELECT asin, count(*) AS n_reviews, sum(overall) AS s FROM {{cleaned}} GROUP BY asin),
     prior AS (SELECT sum(s) / sum(n_reviews) AS m, sum(n_reviews) / count(*) AS c FROM p),
     b AS (SELECT asin, n_reviews, floor((c * m + s) / (c + n_reviews) * 100.0 + 0.5) / 100.0 AS adjusted FROM p, prior)
SELECT CAST(row_number() OVER (ORDER BY adjusted DESC, n_reviews DESC, asin) AS INTEGER) AS rank, asin, n_reviews, adjusted
FROM b ORDER BY adjusted DESC, n_reviews DESC, asin LIMIT 100
