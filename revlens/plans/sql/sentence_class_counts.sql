SELECT score, ['Strongly Negative', 'Negative', 'Neutral', 'Positive', 'Strongly Positive'][score] AS label,
       count(*) AS n_sentences, count(DISTINCT review_id) AS n_reviews
FROM {{lexicon_scores}} GROUP BY score
