SELECT min(review_id) AS first_review_id, count(*) AS n_copies, asin, reviewerID, overall
FROM reviews
GROUP BY asin, helpful, overall, reviewText, reviewTime, reviewerID, reviewerName, summary, unixReviewTime
HAVING count(*) >= 2
