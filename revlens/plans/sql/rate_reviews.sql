SELECT review_id, asin, 'np' AS strategy, np AS predicted FROM {{lexicon_ratings}}
