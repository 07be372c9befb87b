SELECT min(review_id) AS review_id, count(*) AS n_reviews, reviewText FROM {{cleaned}}
WHERE reviewText NOT IN (SELECT reviewText FROM reviews JOIN sentence_labels USING (review_id) WHERE reviewText IS NOT NULL)
GROUP BY reviewText
