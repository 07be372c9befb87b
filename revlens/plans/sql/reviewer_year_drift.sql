SELECT reviewerID, year, count(*) AS n_reviews, avg(overall) AS mean_overall, avg(np) AS mean_predicted,
       avg(overall - np) AS mean_gap
FROM (SELECT *, CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS year
      FROM {{lexicon_ratings}})
WHERE np IS NOT NULL AND year IS NOT NULL
GROUP BY reviewerID, year HAVING count(*) >= 2
