SELECT overall, CAST(greatest(1, least(5, floor(np + 0.5))) AS INTEGER) AS predicted_class, count(*) AS n_reviews
FROM {{lexicon_ratings}} WHERE np IS NOT NULL GROUP BY 1, 2
