SELECT review_id, n, ms AS rating FROM {{model_ratings}}
