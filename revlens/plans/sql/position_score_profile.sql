SELECT overall, CASE WHEN pos = 0 THEN 'first' WHEN pos = n - 1 THEN 'last' ELSE 'middle' END AS position,
       count(*) AS n_sentences, avg(score) AS mean_score
FROM {{lexicon_scores}} WHERE n >= 3 GROUP BY 1, 2
