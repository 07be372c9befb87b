SELECT min(review_id) AS first_review_id, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers,
       count(DISTINCT asin) AS n_products, min(overall) AS min_overall, max(overall) AS max_overall
FROM {{cleaned}}
GROUP BY regexp_replace(reviewText, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')
HAVING count(DISTINCT reviewerID) >= 2
