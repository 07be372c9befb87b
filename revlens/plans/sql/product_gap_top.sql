SELECT CAST(row_number() OVER (ORDER BY abs_error DESC, asin) AS INTEGER) AS rank, asin, n_reviews,
       avg_overall, avg_predicted, abs_error
FROM (SELECT asin, count(*) AS n_reviews, ROUND2_MEAN(overall) AS avg_overall,
             ROUND2_MEAN(np) AS avg_predicted,
             abs(ROUND2_MEAN(overall) - ROUND2_MEAN(np)) AS abs_error
      FROM {{lexicon_ratings}} GROUP BY asin HAVING count(np) > 0 AND count(*) >= 10)
ORDER BY abs_error DESC, asin LIMIT 100
