SELECT reviewerID, count(*) AS n_reviews, avg(overall) AS mean_overall, avg(np) AS mean_predicted,
       avg(overall - np) AS mean_gap
FROM {{lexicon_ratings}} WHERE np IS NOT NULL GROUP BY reviewerID HAVING count(*) >= 5
