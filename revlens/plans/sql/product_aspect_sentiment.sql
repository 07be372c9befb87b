WITH scores AS (SELECT review_id, pos, asin, score FROM {{lexicon_scores}}),
products AS (SELECT asin, avg(score) AS product_score FROM scores GROUP BY asin),
mentions AS (SELECT DISTINCT review_id, pos, token FROM {{tokens}} WHERE token NOT IN (SELECT token FROM {{lexicon_clean}}))
SELECT s.asin, token, count(*) AS n_sentences, avg(score) AS mean_score, any_value(product_score) AS product_score
FROM mentions JOIN scores s USING (review_id, pos) JOIN products p ON s.asin = p.asin
GROUP BY s.asin, token HAVING count(*) >= 20
