SELECT review_id, n, fals AS rating FROM {{model_ratings}}
