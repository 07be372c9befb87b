SELECT review_id, n, mss AS rating FROM {{model_ratings}}
