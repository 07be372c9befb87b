SELECT review_id, n, np AS rating FROM {{model_ratings}}
