SELECT asin, count(*) AS n_reviews, ROUND2_MEAN(overall) AS avg_overall
FROM {{cleaned}} GROUP BY asin
