WITH words AS (SELECT * FROM {{tokens}}),
phrases AS (
  SELECT review_id, token AS phrase, 1 AS n_words FROM words
  UNION
  SELECT a.review_id, a.token || ' ' || b.token, 2
  FROM words a JOIN words b ON a.review_id = b.review_id AND a.pos = b.pos AND a.tpos + 1 = b.tpos)
SELECT phrase, n_words, count(*) AS n_reviews, avg(overall) AS mean_overall, avg(np) AS mean_predicted
FROM phrases JOIN {{lexicon_ratings}} USING (review_id)
GROUP BY phrase, n_words HAVING count(*) >= 20
