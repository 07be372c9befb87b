SELECT review_id, pos, n, sentence FROM {{sentences}}
