SELECT review_id, n, mo AS rating FROM {{model_ratings}}
