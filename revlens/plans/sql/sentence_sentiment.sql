SELECT review_id, pos, n, score,
       ['Strongly Negative', 'Negative', 'Neutral', 'Positive', 'Strongly Positive'][score] AS label
FROM {{lexicon_scores}}
