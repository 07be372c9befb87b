SELECT review_id, overall, np AS predicted FROM {{lexicon_ratings}}
