SELECT overall, count(*) AS n_reviews, count(*) FILTER (WHERE abs(overall - np) > 1.0) AS n_mismatch,
       count(*) FILTER (WHERE abs(overall - np) > 1.0) / count(*) AS mismatch_share
FROM {{lexicon_ratings}} WHERE np IS NOT NULL GROUP BY overall
