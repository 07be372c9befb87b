SELECT review_id, n, sflam AS rating FROM {{model_ratings}}
