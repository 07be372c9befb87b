SELECT review_id, n, fso AS rating FROM {{model_ratings}}
