SELECT asin, year, count(*) AS n_reviews, count(np) AS n_rated,
       ROUND2_MEAN(overall) AS avg_overall, ROUND2_MEAN(np) AS avg_predicted
FROM (SELECT *, CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS year
      FROM {{lexicon_ratings}})
WHERE year IS NOT NULL GROUP BY asin, year
