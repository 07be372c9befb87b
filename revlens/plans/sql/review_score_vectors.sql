SELECT review_id, asin, overall, list(score ORDER BY pos) AS scores
FROM {{lexicon_scores}} GROUP BY review_id, asin, overall
