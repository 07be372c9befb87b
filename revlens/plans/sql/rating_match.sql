SELECT review_id, asin, overall, np AS predicted, abs(overall - np) AS gap, abs(overall - np) <= 1.0 AS matches
FROM {{lexicon_ratings}}
